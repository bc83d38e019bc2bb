-- uses: parsed_behavior
SELECT date_trunc('hour', ts) AS hour_start, behavior, count(*) AS records,
       count(DISTINCT user_id) AS distinct_users
FROM parsed_behavior
GROUP BY ALL
