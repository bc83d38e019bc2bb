-- uses: item_window_counts
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count
FROM (SELECT window_end, item_id, view_count,
             row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
      FROM item_window_counts)
WHERE rank <= 3
