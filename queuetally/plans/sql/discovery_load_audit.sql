WITH ranges AS ($discovery_ranges),
stored AS (SELECT DISTINCT hour_local, agent, queue, true AS is_stored FROM agent_hourly_kpi),
batch AS (FROM ($batch_of_ranges) LEFT JOIN stored USING (hour_local, agent, queue))
SELECT queue, if(count(has_agent) = 0, 'empty', 'ok') AS status, backfilled, count(has_agent) AS total,
    count(*) FILTER (has_agent AND is_stored IS NULL) AS inserted,
    count(*) FILTER (has_agent AND is_stored) AS duplicates,
    count(*) FILTER (NOT has_agent) AS rejected
FROM ranges LEFT JOIN batch USING (queue)
GROUP BY queue, backfilled
