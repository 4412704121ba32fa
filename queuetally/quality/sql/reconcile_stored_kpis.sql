WITH fresh AS (SELECT *, $kpi_values AS reading FROM ($hourly_agent_kpis)),
stored AS (SELECT *, $kpi_values AS reading FROM agent_hourly_kpi WHERE agent IS NOT NULL),
compared AS (
    SELECT hour_local, queue, max(fresh.received) AS fresh_calls, sum(stored.received) AS stored_calls,
        CASE WHEN count(stored.reading) = 0 THEN 'missing' WHEN count(fresh.reading) = 0 THEN 'orphan'
            WHEN bool_and(fresh.reading IS NOT DISTINCT FROM stored.reading) THEN 'same' ELSE 'changed' END AS verdict
    FROM fresh FULL JOIN stored USING (hour_local, agent, queue) GROUP BY hour_local, agent, queue
)
SELECT hour_local::DATE AS date_local, queue,
    count(*) FILTER (verdict = 'same') AS n_same, count(*) FILTER (verdict = 'changed') AS n_changed,
    count(*) FILTER (verdict = 'missing') AS n_missing, count(*) FILTER (verdict = 'orphan') AS n_orphan,
    coalesce(sum(fresh_calls), 0)::BIGINT AS fresh_received, coalesce(sum(stored_calls), 0)::BIGINT AS stored_received
FROM compared GROUP BY ALL
