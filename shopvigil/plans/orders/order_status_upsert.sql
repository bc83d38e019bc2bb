-- uses: _creates_next_pay, order_pay_status
SELECT order_id, create_seq, create_ts, pay_ts, status FROM order_pay_status
