-- Well-formed behaviour records, each (kafka_partition, kafka_offset) once.
SELECT kafka_partition, kafka_offset, user_id, item_id, category_id, behavior, ts
FROM (
  SELECT kafka_partition, kafka_offset, n, behavior,
    CASE WHEN regexp_full_match(f0, '[+-]?[0-9]+') THEN TRY_CAST(f0 AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS category_id,
    CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS secs,
    CASE WHEN secs BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(secs * 1000000) END AS ts
  FROM (
    SELECT kafka_partition, kafka_offset, len(a) AS n,
      regexp_replace(a[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0,
      regexp_replace(a[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
      regexp_replace(a[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
      regexp_replace(a[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS behavior,
      regexp_replace(a[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, string_split(value, ',') AS a
          FROM behavior_topic WHERE value IS NOT NULL)
  )
)
WHERE n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND ts IS NOT NULL
