-- uses: parsed_behavior
WITH active AS (
  SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM parsed_behavior
), cohorts AS (
  SELECT user_id, min(day) AS cohort_date FROM active GROUP BY user_id
), sizes AS (
  SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY cohort_date
)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_after, count(*) AS active_users,
       any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day
