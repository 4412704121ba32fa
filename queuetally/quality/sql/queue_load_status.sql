WITH used AS ($usable_rows),
marks AS (SELECT queue, max(hour_local) AS hwm_local FROM agent_hourly_kpi GROUP BY queue),
figures AS (
    SELECT queue, queue_ord, max(hour_local) AS source_hour, hwm_local,
        date_sub('hour', hwm_local, source_hour) AS hours_behind,
        coalesce(sum(calls) FILTER (hwm_local IS NULL OR hour_local > hwm_local), 0)::BIGINT AS pending_received
    FROM used FULL JOIN marks USING (queue) FULL JOIN queues USING (queue) GROUP BY queue, queue_ord, hwm_local
)
SELECT queue,
    CASE WHEN queue_ord IS NULL THEN 'unconfigured' WHEN source_hour IS NULL THEN 'no_data'
        WHEN hwm_local IS NULL THEN 'never_loaded' WHEN hours_behind > 2 THEN 'behind' ELSE 'current' END AS status,
    source_hour, hwm_local, hours_behind, pending_received
FROM figures
