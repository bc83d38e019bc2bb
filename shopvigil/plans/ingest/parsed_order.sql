-- Well-formed order-event lines; a line received twice gives two rows.
SELECT recv_seq, recv_ts, order_id, event_type, ts
FROM (
  SELECT recv_seq, recv_ts, n, event_type,
    CASE WHEN regexp_full_match(f0, '[+-]?[0-9]+') THEN TRY_CAST(f0 AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS secs,
    CASE WHEN secs BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(secs * 1000000) END AS ts
  FROM (
    SELECT recv_seq, CAST(recv_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS recv_ts, len(a) AS n,
      regexp_replace(a[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0,
      regexp_replace(a[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS event_type,
      regexp_replace(a[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM (SELECT recv_seq, recv_ts, string_split(line, ',') AS a FROM order_lines
          WHERE line IS NOT NULL)
  )
)
WHERE n >= 3 AND order_id IS NOT NULL AND ts IS NOT NULL
