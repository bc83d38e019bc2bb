-- uses: parsed_behavior
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, buy_count
FROM (SELECT window_end, item_id, buy_count,
             row_number() OVER (PARTITION BY window_end ORDER BY buy_count DESC, item_id) AS rank
      FROM (SELECT make_timestamp((pane + i) * 300000000) AS window_end, item_id, count(*) AS buy_count
            FROM (SELECT item_id, (epoch_us(ts) - (((epoch_us(ts) % 300000000) + 300000000) % 300000000)) // 300000000 AS pane
                  FROM parsed_behavior WHERE behavior = 'buy') AS v,
                 range(1, 13) AS r(i)
            GROUP BY ALL))
WHERE rank <= 3
