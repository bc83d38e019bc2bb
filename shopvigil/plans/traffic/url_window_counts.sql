-- uses: parsed_access
SELECT make_timestamp((pane + i) * 5000000 - 60000000) AS window_start,
       make_timestamp((pane + i) * 5000000) AS window_end,
       url, count(*) AS hit_count
FROM (SELECT url, (epoch_us(ts) - (((epoch_us(ts) % 5000000) + 5000000) % 5000000)) // 5000000 AS pane
      FROM parsed_access) AS v,
     range(1, 13) AS r(i)
GROUP BY ALL
