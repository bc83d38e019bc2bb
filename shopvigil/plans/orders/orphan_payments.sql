-- uses: parsed_order
SELECT p.order_id, p.recv_seq AS pay_seq, p.ts AS pay_ts,
       EXISTS (SELECT 1 FROM parsed_order c WHERE c.order_id = p.order_id AND c.event_type = 'create'
               AND (c.ts > p.ts OR (c.ts = p.ts AND c.recv_seq > p.recv_seq))) AS has_later_create
FROM parsed_order p
WHERE p.event_type = 'pay'
  AND NOT EXISTS (SELECT 1 FROM parsed_order c WHERE c.order_id = p.order_id AND c.event_type = 'create'
                  AND (c.ts < p.ts OR (c.ts = p.ts AND c.recv_seq < p.recv_seq)))
