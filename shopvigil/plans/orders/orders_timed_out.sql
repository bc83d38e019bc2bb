-- uses: _creates_next_pay, order_pay_status
SELECT 'timeout order' AS label, order_id, create_seq, create_ts,
       create_ts + INTERVAL 600 SECOND AS deadline_ts, message
FROM order_pay_status WHERE status = 'timeout'
