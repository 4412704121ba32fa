WITH probe AS ($probe_batch),
triggered AS (SELECT queue FROM ($first_agent_sightings)),
batch AS (
    FROM ($hourly_agent_kpis) SEMI JOIN triggered USING (queue)
    UNION ALL
    FROM probe ANTI JOIN triggered USING (queue)
)
SELECT appended.*, appended.agent NOT IN ($known_agents) AS new_agent, probe.agent IS NULL AS from_backfill
FROM ($appended_batch) appended LEFT JOIN probe USING (hour_local, agent, queue)
