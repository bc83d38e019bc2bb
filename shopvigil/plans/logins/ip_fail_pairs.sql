-- uses: parsed_login
SELECT ip, recv_seq AS first_seq, next_seq AS second_seq, user_id AS first_user_id,
       next_user AS second_user_id, ts AS first_fail_ts, next_ts AS second_fail_ts
FROM (SELECT ip, user_id, recv_seq, ts, event_type,
             lead(recv_seq) OVER w AS next_seq, lead(ts) OVER w AS next_ts,
             lead(event_type) OVER w AS next_type, lead(user_id) OVER w AS next_user
      FROM parsed_login
      WINDOW w AS (PARTITION BY ip ORDER BY ts, recv_seq))
WHERE event_type = 'fail' AND next_type = 'fail' AND epoch_us(next_ts) - epoch_us(ts) < 2000000
