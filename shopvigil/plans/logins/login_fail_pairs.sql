-- uses: parsed_login
SELECT user_id, recv_seq AS first_seq, next_seq AS second_seq, ts AS first_fail_ts,
       next_ts AS second_fail_ts, '在2秒内连续2次登陆失败！' AS message
FROM (SELECT user_id, recv_seq, ts, event_type,
             lead(recv_seq) OVER w AS next_seq, lead(ts) OVER w AS next_ts,
             lead(event_type) OVER w AS next_type
      FROM parsed_login
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, recv_seq))
WHERE event_type = 'fail' AND next_type = 'fail' AND epoch_us(next_ts) - epoch_us(ts) < 2000000
