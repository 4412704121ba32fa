SELECT *, $kpis
FROM (
    SELECT hour_local, agent, queue, $counter_sums
    FROM ($source_rows) SEMI JOIN queues USING (queue)
    WHERE is_summary AND has_agent AND interval_start_utc BETWEEN '2025-08-01 05:00:00' AND '2025-09-01 20:00:00'
    GROUP BY ALL
)
