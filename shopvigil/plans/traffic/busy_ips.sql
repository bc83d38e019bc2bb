-- uses: parsed_access
SELECT window_end, ip, count(*) AS hit_count, count(DISTINCT url) AS distinct_urls
FROM (SELECT make_timestamp((pane + i) * 5000000) AS window_end, ip, url
      FROM (SELECT ip, url, (epoch_us(ts) - (((epoch_us(ts) % 5000000) + 5000000) % 5000000)) // 5000000 AS pane
            FROM parsed_access) AS v,
           range(1, 13) AS r(i))
GROUP BY window_end, ip
HAVING count(*) >= 30
