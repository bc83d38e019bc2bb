-- uses: parsed_behavior, parsed_access, parsed_login, parsed_order
SELECT 'behavior_topic' AS table_name, l AS lines, l - w AS malformed, w AS well_formed
FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT kafka_partition, kafka_offset FROM behavior_topic)) AS l,
             (SELECT count(*) FROM parsed_behavior) AS w)
UNION ALL
SELECT 'access_lines', l, l - w, w
FROM (SELECT (SELECT count(*) FROM access_lines) AS l, (SELECT count(*) FROM parsed_access) AS w)
UNION ALL
SELECT 'login_lines', l, l - w, w
FROM (SELECT (SELECT count(*) FROM login_lines) AS l, (SELECT count(*) FROM parsed_login) AS w)
UNION ALL
SELECT 'order_lines', l, l - w, w
FROM (SELECT (SELECT count(*) FROM order_lines) AS l, (SELECT count(*) FROM parsed_order) AS w)
