WITH active AS (SELECT DISTINCT agent, week_start, true AS is_active FROM ($usable_rows) WHERE t_logged_in > 0),
cohorts AS (SELECT agent, min(week_start) AS cohort_week, max(max(week_start)) OVER () AS last_week
    FROM active GROUP BY agent),
expected AS (SELECT *, unnest(generate_series(0, (last_week - cohort_week) // 7)) AS weeks_since FROM cohorts)
SELECT cohort_week, weeks_since, count(*) AS cohort_size, count(is_active) AS n_active,
    (round(10000 * n_active / cohort_size)::BIGINT * 0.01)::DECIMAL(18, 2) AS retained_pct
FROM expected LEFT JOIN active ON active.agent = expected.agent AND week_start = cohort_week + 7 * weeks_since::INTEGER
GROUP BY cohort_week, weeks_since
