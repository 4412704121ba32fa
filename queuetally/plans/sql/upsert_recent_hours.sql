WITH batch AS ($probe_batch),
fresh AS (SELECT *, $kpi_values AS reading FROM batch),
stored AS (SELECT *, $kpi_values AS reading FROM agent_hourly_kpi)
SELECT stored.* EXCLUDE (reading) FROM stored LEFT JOIN fresh USING (hour_local, agent, queue)
WHERE fresh.reading IS NULL OR fresh.reading IS NOT DISTINCT FROM stored.reading
UNION ALL
SELECT fresh.* EXCLUDE (reading), TIMESTAMP '2025-09-01 15:00:00'
    FROM fresh JOIN stored USING (hour_local, agent, queue)
WHERE fresh.reading IS DISTINCT FROM stored.reading
UNION ALL
($appended_batch)
