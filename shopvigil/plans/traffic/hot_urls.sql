-- uses: url_window_counts
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, hit_count
FROM (SELECT window_end, url, hit_count,
             row_number() OVER (PARTITION BY window_end ORDER BY hit_count DESC, url) AS rank
      FROM url_window_counts)
WHERE rank <= 5
