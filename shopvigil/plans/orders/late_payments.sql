-- uses: _creates_next_pay
SELECT order_id, create_seq, create_ts, next_pay_ts AS pay_ts,
       CAST(floor((next_pay_t - epoch_us(create_ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM _creates_next_pay
WHERE next_pay_t - epoch_us(create_ts) >= 600000000
