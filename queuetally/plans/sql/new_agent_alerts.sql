WITH sightings AS (FROM ($first_agent_sightings) JOIN queues USING (queue)),
loaded AS (SELECT DISTINCT queue, queue_ord, agent FROM ($discovery_batch) JOIN queues USING (queue)),
flagged AS (
    SELECT *, agent NOT IN ($known_agents) AND NOT EXISTS (
        FROM sightings WHERE sightings.agent = loaded.agent AND sightings.queue_ord < loaded.queue_ord
    ) AS alerted
    FROM loaded
)
SELECT queue, if(bool_or(alerted), 'new_agents', 'all_known') AS status, count(*) FILTER (alerted) AS n_new,
    coalesce(string_agg(agent, ',' ORDER BY agent) FILTER (alerted), '') AS agents
FROM flagged GROUP BY queue
