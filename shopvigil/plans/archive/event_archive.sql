-- uses: parsed_behavior, parsed_access, parsed_login, parsed_order
SELECT table_name, CAST(ts AS DATE) AS event_date, count(*) AS records
FROM (SELECT 'behavior_topic' AS table_name, ts FROM parsed_behavior
      UNION ALL SELECT 'access_lines', ts FROM parsed_access
      UNION ALL SELECT 'login_lines', ts FROM parsed_login
      UNION ALL SELECT 'order_lines', ts FROM parsed_order)
GROUP BY ALL
