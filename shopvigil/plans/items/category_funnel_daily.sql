-- uses: parsed_behavior
SELECT CAST(ts AS DATE) AS day, category_id,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT user_id) AS users,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN (count(*) FILTER (WHERE behavior = 'buy')) / (count(*) FILTER (WHERE behavior = 'pv')) END
         AS buy_per_view
FROM parsed_behavior
GROUP BY ALL
