-- uses: parsed_login, _user_bursts
SELECT b.user_id, b.first_fail_ts, b.last_fail_ts, b.fail_count, s.ts AS success_ts, s.ip AS success_ip
FROM (SELECT * FROM _user_bursts WHERE fail_count >= 2) AS b,
LATERAL (SELECT e.ts, e.ip FROM parsed_login AS e
         WHERE e.user_id = b.user_id AND e.event_type = 'success'
           AND (e.ts > b.last_fail_ts OR (e.ts = b.last_fail_ts AND e.recv_seq > b.last_seq))
         ORDER BY e.ts, e.recv_seq LIMIT 1) AS s
WHERE epoch_us(s.ts) - epoch_us(b.last_fail_ts) < 600000000
