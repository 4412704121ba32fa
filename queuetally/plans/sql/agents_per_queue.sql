SELECT queue, agent, min(hour_local) AS first_hour_local, count(*) AS n_hours,
    row_number() OVER (PARTITION BY queue ORDER BY min(hour_local), agent) AS position,
    count(*) OVER (PARTITION BY queue) AS n_agents
FROM ($hourly_agent_kpis) GROUP BY queue, agent
