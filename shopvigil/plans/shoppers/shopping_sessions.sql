-- uses: parsed_behavior
WITH steps AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800000000, true) AS fresh
  FROM parsed_behavior WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY user_id ORDER BY ts) AS visit
  FROM steps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS records,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT item_id) AS distinct_items
FROM numbered
GROUP BY user_id, visit
