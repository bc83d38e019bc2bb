-- uses: parsed_access
WITH searches AS (
  SELECT CAST(ts AS DATE) AS search_date, ip,
         list_filter(string_split(substr(url, 9), '&'), lambda part: starts_with(part, 'q='))[1] AS given
  FROM parsed_access WHERE starts_with(url, '/search?')
), terms AS (
  SELECT search_date, ip,
         trim(lower(try(url_decode(replace(substr(given, 3), '+', ' ')))), ' ') AS term
  FROM searches WHERE regexp_full_match(given, '(?s)([^%]|%[0-9A-Fa-f]{2})*')
)
SELECT search_date, term, count(*) AS searches, count(DISTINCT ip) AS clients
FROM terms WHERE term <> ''
GROUP BY search_date, term
