SELECT row_number() OVER (ORDER BY queue_ord, hour_local, agent) AS position, report.*,
    TIMESTAMP '2025-09-01 15:00:00' AS loaded_at
FROM ($hourly_agent_kpis) report JOIN queues USING (queue)
