-- uses: _user_bursts
SELECT user_id, first_fail_ts, last_fail_ts, fail_count,
       '2秒内连续登陆失败' || fail_count || '次' AS message
FROM _user_bursts WHERE fail_count >= 2
