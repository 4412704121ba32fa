SELECT row_number() OVER (ORDER BY agent) AS position, agent, added
FROM (
    SELECT agent, false AS added FROM ($known_agents)
    UNION ALL
    SELECT DISTINCT agent, true FROM ($first_agent_sightings)
)
