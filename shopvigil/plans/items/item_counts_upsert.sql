-- uses: item_window_counts
SELECT * FROM item_window_counts
