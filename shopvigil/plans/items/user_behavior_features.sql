-- uses: parsed_behavior
SELECT user_id, count(*) AS records,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT item_id) AS distinct_items,
       count(DISTINCT category_id) AS distinct_categories,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) AS active_days
FROM parsed_behavior
GROUP BY user_id
