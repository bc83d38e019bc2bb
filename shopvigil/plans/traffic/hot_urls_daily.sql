-- uses: parsed_access
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, hit_count
FROM (SELECT window_end, url, hit_count,
             row_number() OVER (PARTITION BY window_end ORDER BY hit_count DESC, url) AS rank
      FROM (SELECT make_timestamp((pane + i) * 7200000000) AS window_end, url, count(*) AS hit_count
            FROM (SELECT url, (epoch_us(ts) - (((epoch_us(ts) % 7200000000) + 7200000000) % 7200000000)) // 7200000000 AS pane
                  FROM parsed_access) AS v,
                 range(1, 13) AS r(i)
            GROUP BY ALL))
WHERE rank <= 5
