-- uses: parsed_behavior, parsed_access, parsed_login, parsed_order
SELECT 'behavior_topic' AS table_name, kafka_partition || ':' || kafka_offset AS locator, value AS raw
FROM (SELECT DISTINCT kafka_partition, kafka_offset, value FROM behavior_topic) AS r
WHERE NOT EXISTS (SELECT 1 FROM parsed_behavior p
                  WHERE p.kafka_partition = r.kafka_partition AND p.kafka_offset = r.kafka_offset)
UNION ALL
SELECT 'access_lines', log_file || ':' || line_no, line
FROM access_lines AS r
WHERE NOT EXISTS (SELECT 1 FROM parsed_access p WHERE p.log_file = r.log_file AND p.line_no = r.line_no)
UNION ALL
SELECT 'login_lines', CAST(recv_seq AS VARCHAR), line
FROM login_lines AS r WHERE NOT EXISTS (SELECT 1 FROM parsed_login p WHERE p.recv_seq = r.recv_seq)
UNION ALL
SELECT 'order_lines', CAST(recv_seq AS VARCHAR), line
FROM order_lines AS r WHERE NOT EXISTS (SELECT 1 FROM parsed_order p WHERE p.recv_seq = r.recv_seq)
