-- uses: parsed_behavior
WITH bought AS (
  SELECT DISTINCT user_id, item_id FROM parsed_behavior WHERE behavior = 'buy'
), buyers AS (
  SELECT item_id, count(*) AS n FROM bought GROUP BY item_id
), pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS common_buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY common_buyers DESC, other_item_id) AS rank
  FROM pairs
)
SELECT r.item_id, CAST(rank AS INTEGER) AS rank, other_item_id, common_buyers,
       common_buyers / a.n AS confidence,
       common_buyers / a.n / (b.n / (SELECT count(DISTINCT user_id) FROM bought)) AS lift
FROM ranked r JOIN buyers a ON a.item_id = r.item_id JOIN buyers b ON b.item_id = r.other_item_id
WHERE rank <= 5
