-- uses: _creates_next_pay
SELECT CAST(create_ts AS DATE) AS day, count(*) AS creates,
       count(*) FILTER (WHERE next_pay_t - epoch_us(create_ts) < 600000000) AS paid_in_time,
       count(*) FILTER (WHERE next_pay_t - epoch_us(create_ts) >= 600000000) AS paid_late,
       count(*) FILTER (WHERE next_pay_t IS NULL) AS never_paid
FROM _creates_next_pay
GROUP BY ALL
