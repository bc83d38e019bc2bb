-- uses: _creates_next_pay, order_pay_status
SELECT date_trunc('hour', create_ts) AS hour_start, count(*) AS creates,
       count(*) FILTER (WHERE status = 'paid') AS paid,
       count(*) FILTER (WHERE status = 'timeout') AS timeouts,
       (count(*) FILTER (WHERE status = 'paid')) / count(*) AS paid_ratio
FROM order_pay_status GROUP BY ALL
