SELECT queue, queue_ord, max(hour_local) AS hwm_local,
    coalesce(max(hour_local) + INTERVAL 5 HOUR - INTERVAL 2 HOUR, TIMESTAMP '2025-08-01 05:00:00') AS start_utc,
    TIMESTAMP '2025-09-01 20:00:00' AS end_utc
FROM queues LEFT JOIN agent_hourly_kpi USING (queue)
GROUP BY queue, queue_ord
