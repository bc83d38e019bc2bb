-- uses: parsed_behavior
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count
FROM (SELECT window_end, item_id, view_count,
             row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
      FROM (SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, item_id, count(*) AS view_count
            FROM parsed_behavior WHERE behavior = 'pv'
            GROUP BY ALL))
WHERE rank <= 3
