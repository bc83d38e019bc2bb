-- uses: parsed_access
SELECT window_end, CAST(rank AS INTEGER) AS rank, ip, hit_count
FROM (SELECT window_end, ip, hit_count,
             row_number() OVER (PARTITION BY window_end ORDER BY hit_count DESC, ip) AS rank
      FROM (SELECT make_timestamp((pane + i) * 5000000) AS window_end, ip, count(*) AS hit_count
            FROM (SELECT ip, (epoch_us(ts) - (((epoch_us(ts) % 5000000) + 5000000) % 5000000)) // 5000000 AS pane
                  FROM parsed_access) AS v,
                 range(1, 13) AS r(i)
            GROUP BY ALL))
WHERE rank <= 5
