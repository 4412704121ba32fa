SELECT hour_local::DATE AS date_local, queue, count(*) AS n_rows, count(*) FILTER (delay_s < 0) AS n_early,
    count(*) FILTER (delay_s > 7200) AS n_overdue,
    list(delay_s ORDER BY delay_s)[(count(*) + 1) // 2] AS median_delay_s, max(delay_s) AS max_delay_s
FROM (SELECT *, (date_diff('microsecond', hour_local, loaded_at) - 3600000000) // 1000000 AS delay_s
    FROM agent_hourly_kpi)
GROUP BY ALL
