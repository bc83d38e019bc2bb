-- uses: parsed_behavior
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count
FROM (SELECT window_end, item_id, view_count,
             row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
      FROM (SELECT make_timestamp((pane + i) * 7200000000) AS window_end, item_id, count(*) AS view_count
            FROM (SELECT item_id, (epoch_us(ts) - (((epoch_us(ts) % 7200000000) + 7200000000) % 7200000000)) // 7200000000 AS pane
                  FROM parsed_behavior WHERE behavior = 'pv') AS v,
                 range(1, 13) AS r(i)
            GROUP BY ALL))
WHERE rank <= 3
