-- uses: parsed_behavior
SELECT user_id, item_id,
       CASE WHEN first_view <= first_buy_ts THEN first_view END AS first_view_ts,
       first_buy_ts,
       CASE WHEN first_view <= first_buy_ts
            THEN CAST(epoch(first_buy_ts) - epoch(first_view) AS BIGINT) END AS seconds_to_buy
FROM (SELECT user_id, item_id,
             min(ts) FILTER (WHERE behavior = 'buy') AS first_buy_ts,
             min(ts) FILTER (WHERE behavior = 'pv') AS first_view
      FROM parsed_behavior GROUP BY user_id, item_id)
WHERE first_buy_ts IS NOT NULL
