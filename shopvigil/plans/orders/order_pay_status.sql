-- uses: _creates_next_pay
SELECT order_id, create_seq, create_ts,
       CASE WHEN next_pay_t - epoch_us(create_ts) < 600000000 THEN next_pay_ts END AS pay_ts,
       CASE WHEN next_pay_t - epoch_us(create_ts) < 600000000 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN next_pay_t - epoch_us(create_ts) < 600000000 THEN 'pay successfully!' ELSE 'timeout!' END AS message
FROM _creates_next_pay
