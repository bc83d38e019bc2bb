-- uses: parsed_login
SELECT user_id, min(ts) AS first_fail_ts, max(ts) AS last_fail_ts,
       arg_max(recv_seq, (t, recv_seq)) AS last_seq, count(*) AS fail_count
FROM (
  SELECT user_id, recv_seq, ts, t, f,
         min(t) FILTER (WHERE f) OVER (PARTITION BY user_id ORDER BY t
             RANGE BETWEEN 2000000 PRECEDING AND CURRENT ROW) + 2000000 AS fire,
         min(t) FILTER (WHERE NOT f) OVER (PARTITION BY user_id ORDER BY t, recv_seq
             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_reset
  FROM (SELECT user_id, recv_seq, ts, epoch_us(ts) AS t, event_type = 'fail' AS f FROM parsed_login)
)
WHERE f AND (next_reset IS NULL OR next_reset > fire)
GROUP BY user_id, fire
