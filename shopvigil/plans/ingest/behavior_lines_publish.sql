SELECT CAST(NULL AS BLOB) AS key, value
FROM (SELECT DISTINCT kafka_partition, kafka_offset, value FROM behavior_topic)
WHERE value IS NOT NULL
