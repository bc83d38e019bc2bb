-- uses: parsed_access
WITH pages AS (
  SELECT ip, ts, log_file, line_no, string_split(url, '?')[1] AS page FROM parsed_access
), steps AS (
  SELECT page AS from_page,
         CASE WHEN epoch_us(lead(ts) OVER w) - epoch_us(ts) < 1800000000 THEN lead(page) OVER w END AS to_page
  FROM pages WINDOW w AS (PARTITION BY ip ORDER BY ts, log_file, line_no)
), hits AS (
  SELECT page AS from_page, count(*) AS from_hits FROM pages GROUP BY page
)
SELECT from_page, to_page, count(*) AS moves, any_value(from_hits) AS from_hits,
       count(*) / any_value(from_hits) AS share
FROM steps JOIN hits USING (from_page)
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
