WITH batch AS ($discovery_batch),
expected AS (
    SELECT queue, unnest((SELECT list(DISTINCT agent) FROM agent_watchlist)) AS agent
    FROM (SELECT DISTINCT queue FROM batch)
)
SELECT queue, agent, count(hour_local) > 0 AS present, count(hour_local) AS n_hours, max(hour_local) AS last_hour_local
FROM expected LEFT JOIN batch USING (queue, agent) GROUP BY queue, agent
