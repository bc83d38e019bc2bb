-- uses: parsed_login
SELECT date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (WHERE event_type = 'fail') AS fails,
       count(*) FILTER (WHERE event_type = 'success') AS successes,
       count(*) FILTER (WHERE event_type <> 'fail' AND event_type <> 'success') AS others,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'fail') AS failing_users,
       count(DISTINCT ip) FILTER (WHERE event_type = 'fail') AS failing_ips
FROM parsed_login
GROUP BY ALL
