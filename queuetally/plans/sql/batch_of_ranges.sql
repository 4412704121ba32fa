-- The KPI rows within the relation "ranges", with has_agent.
SELECT hour_local, agent, queue, $kpis, has_agent
FROM (
    SELECT hour_local, agent, queue, has_agent, $counter_sums
    FROM ($source_rows) JOIN ranges USING (queue)
    WHERE is_summary AND interval_start_utc BETWEEN start_utc AND end_utc
    GROUP BY ALL
)
