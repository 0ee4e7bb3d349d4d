WITH cohorts AS (
    SELECT mid, min(day) AS cohort, count(*) OVER (PARTITION BY min(day)) AS cohort_size FROM $startups GROUP BY mid
)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_date, (day - cohort)::INTEGER AS days_after, cohort_size,
       count(DISTINCT mid) AS active_devices, count(DISTINCT mid) / cohort_size AS retention
FROM $startups JOIN cohorts USING (mid) GROUP BY cohort, day, cohort_size
