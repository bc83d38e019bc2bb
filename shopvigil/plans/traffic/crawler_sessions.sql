-- uses: parsed_access
WITH steps AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800000000, true) AS fresh
  FROM parsed_access WINDOW w AS (PARTITION BY ip ORDER BY ts)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY ip ORDER BY ts) AS visit FROM steps
), timed AS (
  SELECT *, min(ts) OVER (PARTITION BY ip, visit) AS session_start FROM numbered
), per_minute AS (
  SELECT ip, visit, (epoch_us(ts) - epoch_us(session_start)) // 60000000 AS minute, count(*) AS n
  FROM timed GROUP BY ALL
), even AS (
  SELECT ip, visit, max(minute) + 1 AS minutes, max(n) AS most FROM per_minute GROUP BY ip, visit
)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, any_value(minutes) AS minutes,
       count(*) AS requests, count(DISTINCT url) AS distinct_urls
FROM timed JOIN even USING (ip, visit)
GROUP BY ip, visit
HAVING distinct_urls >= 20 AND any_value(minutes) >= 3 AND any_value(most) * any_value(minutes) <= 2 * count(*)
