-- uses: parsed_behavior
SELECT window_end, CAST(rank AS INTEGER) AS rank, category_id, view_count
FROM (SELECT window_end, category_id, view_count,
             row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, category_id) AS rank
      FROM (SELECT make_timestamp((pane + i) * 300000000) AS window_end, category_id, count(*) AS view_count
            FROM (SELECT category_id, (epoch_us(ts) - (((epoch_us(ts) % 300000000) + 300000000) % 300000000)) // 300000000 AS pane
                  FROM parsed_behavior WHERE behavior = 'pv') AS v,
                 range(1, 13) AS r(i)
            GROUP BY ALL))
WHERE rank <= 3
