-- uses: parsed_behavior
SELECT make_timestamp((pane + i) * 300000000 - 3600000000) AS window_start,
       make_timestamp((pane + i) * 300000000) AS window_end,
       item_id, count(*) AS view_count
FROM (SELECT item_id, (epoch_us(ts) - (((epoch_us(ts) % 300000000) + 300000000) % 300000000)) // 300000000 AS pane
      FROM parsed_behavior WHERE behavior = 'pv') AS v,
     range(1, 13) AS r(i)
GROUP BY ALL
