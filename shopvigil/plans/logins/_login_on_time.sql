-- uses: parsed_login
SELECT recv_seq, recv_ts, user_id, ip, event_type, ts
FROM (SELECT *, max(ts) OVER (ORDER BY recv_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM parsed_login)
WHERE prior IS NULL OR ts > prior - INTERVAL 1 SECOND
