-- uses: parsed_order
SELECT order_id, count(*) AS pay_count, min(ts) AS first_pay_ts, max(ts) AS last_pay_ts,
       count(DISTINCT ts) AS distinct_pay_seconds
FROM parsed_order WHERE event_type = 'pay'
GROUP BY order_id HAVING count(*) >= 2
