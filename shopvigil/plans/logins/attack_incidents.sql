-- uses: parsed_login
WITH RECURSIVE failures AS (
  SELECT recv_seq, user_id, ip, ts FROM parsed_login WHERE event_type = 'fail'
), cuts AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER u) >= 60000000, true) AS new_u,
            coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER i) >= 60000000, true) AS new_i
  FROM failures WINDOW u AS (PARTITION BY user_id ORDER BY ts), i AS (PARTITION BY ip ORDER BY ts)
), runs AS (
  SELECT *, count(*) FILTER (WHERE new_u) OVER (PARTITION BY user_id ORDER BY ts) AS run_u,
            count(*) FILTER (WHERE new_i) OVER (PARTITION BY ip ORDER BY ts) AS run_i
  FROM cuts
), named AS (
  SELECT *, min(recv_seq) OVER (PARTITION BY user_id, run_u) AS by_user,
            min(recv_seq) OVER (PARTITION BY ip, run_i) AS by_ip
  FROM runs
), links AS (
  SELECT DISTINCT by_user AS a, by_ip AS b FROM named
  UNION SELECT DISTINCT by_ip, by_user FROM named
), reached AS (
  SELECT DISTINCT a AS node, a AS other FROM links
  UNION
  SELECT reached.node, links.b FROM reached JOIN links ON links.a = reached.other
), incidents AS (
  SELECT node, min(other) AS incident_id FROM reached GROUP BY node
)
SELECT incident_id, min(ts) AS first_fail_ts, max(ts) AS last_fail_ts, count(*) AS failures,
       count(DISTINCT user_id) AS users, count(DISTINCT ip) AS ips
FROM named JOIN incidents ON incidents.node = named.by_user
GROUP BY incident_id
HAVING count(*) >= 2
