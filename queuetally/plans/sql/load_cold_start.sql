SELECT hour_local::DATE AS date_local, queue, count(*) AS n_rows, count(DISTINCT agent) AS n_agents,
    count(DISTINCT agent) FILTER (agent NOT IN (FROM agent_allowlist)) AS n_new_agents,
    min(hour_local) AS first_hour, max(hour_local) AS last_hour,
    sum(received)::BIGINT AS received, sum(logged_in_h)::DECIMAL(18, 2) AS logged_in_h
FROM ($hourly_agent_kpis) GROUP BY ALL
