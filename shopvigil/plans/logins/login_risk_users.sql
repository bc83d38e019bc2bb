-- uses: parsed_login, _user_bursts, login_fail_pairs
SELECT b.user_id, b.burst_warnings, coalesce(p.pair_warnings, 0) AS pair_warnings,
       f.failures, f.distinct_fail_ips, b.max_burst
FROM (SELECT user_id, count(*) AS burst_warnings, max(fail_count) AS max_burst
      FROM _user_bursts WHERE fail_count >= 2 GROUP BY user_id) AS b
LEFT JOIN (SELECT user_id, count(*) AS pair_warnings FROM login_fail_pairs GROUP BY user_id) AS p
  ON p.user_id = b.user_id
LEFT JOIN (SELECT user_id, count(*) AS failures, count(DISTINCT ip) AS distinct_fail_ips
           FROM parsed_login WHERE event_type = 'fail' GROUP BY user_id) AS f
  ON f.user_id = b.user_id
