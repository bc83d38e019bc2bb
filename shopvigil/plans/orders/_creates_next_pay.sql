-- uses: parsed_order
SELECT order_id, recv_seq AS create_seq, ts AS create_ts, np.t AS next_pay_t, np.ts AS next_pay_ts
FROM (
  SELECT order_id, recv_seq, ts, event_type,
         min(CASE WHEN event_type = 'pay' THEN {'t': epoch_us(ts), 's': recv_seq, 'ts': ts} END)
           OVER (PARTITION BY order_id ORDER BY epoch_us(ts), recv_seq
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS np
  FROM parsed_order
)
WHERE event_type = 'create'
