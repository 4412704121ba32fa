SELECT queue, agent, min(hour_local) AS first_hour_local, count(DISTINCT hour_local) AS n_hours,
    row_number() OVER (PARTITION BY agent ORDER BY queue_ord) = 1 AS triggers_backfill
FROM ($source_rows) JOIN ($probe_ranges) USING (queue)
WHERE is_summary AND has_agent AND interval_start_utc BETWEEN start_utc AND end_utc AND agent NOT IN ($known_agents)
GROUP BY queue, queue_ord, agent
