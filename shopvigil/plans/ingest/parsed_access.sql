-- Well-formed access-log lines.
SELECT log_file, line_no, ip, user_id, ts, method, url
FROM (
  SELECT log_file, line_no, n, ip, user_id, method, url,
    CASE WHEN regexp_full_match(f3, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f3, '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM (
    SELECT log_file, line_no, len(a) AS n,
      regexp_replace(a[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ip,
      regexp_replace(a[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
      regexp_replace(a[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
      regexp_replace(a[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS method,
      regexp_replace(a[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url
    FROM (SELECT log_file, line_no, string_split(line, ' ') AS a FROM access_lines
          WHERE line IS NOT NULL)
  )
)
WHERE n >= 7 AND ts IS NOT NULL AND year(ts) >= 1
