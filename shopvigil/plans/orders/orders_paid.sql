-- uses: _creates_next_pay, order_pay_status
SELECT 'pay order' AS label, order_id, create_seq, create_ts, pay_ts, message
FROM order_pay_status WHERE status = 'paid'
