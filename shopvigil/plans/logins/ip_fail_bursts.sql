-- uses: parsed_login
SELECT ip, min(ts) AS first_fail_ts, max(ts) AS last_fail_ts, count(*) AS fail_count,
       count(DISTINCT user_id) AS distinct_users,
       '2秒内连续登陆失败' || count(*) || '次' AS message
FROM (
  SELECT ip, user_id, recv_seq, ts, t, f,
         min(t) FILTER (WHERE f) OVER (PARTITION BY ip ORDER BY t
             RANGE BETWEEN 2000000 PRECEDING AND CURRENT ROW) + 2000000 AS fire,
         min(t) FILTER (WHERE NOT f) OVER (PARTITION BY ip ORDER BY t, recv_seq
             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_reset
  FROM (SELECT ip, user_id, recv_seq, ts, epoch_us(ts) AS t, event_type = 'fail' AS f FROM parsed_login)
)
WHERE f AND (next_reset IS NULL OR next_reset > fire)
GROUP BY ip, fire
HAVING count(*) >= 2
