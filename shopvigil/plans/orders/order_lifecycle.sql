-- uses: parsed_order
SELECT order_id,
       count(*) FILTER (WHERE event_type = 'create') AS creates,
       count(*) FILTER (WHERE event_type = 'pay') AS pays,
       count(*) FILTER (WHERE event_type <> 'create' AND event_type <> 'pay') AS others,
       min(ts) FILTER (WHERE event_type = 'create') AS first_create_ts,
       min(ts) FILTER (WHERE event_type = 'pay') AS first_pay_ts,
       min(ts) AS first_event_ts, max(ts) AS last_event_ts
FROM parsed_order GROUP BY order_id
