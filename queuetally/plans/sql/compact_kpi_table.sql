SELECT *, count(*) OVER copies AS n_copies
FROM agent_hourly_kpi
WHERE NOT regexp_full_match(agent, $missing_text)
WINDOW copies AS (PARTITION BY hour_local, agent, queue)
QUALIFY row_number() OVER (copies ORDER BY loaded_at, [(value IS NOT NULL, value) FOR value IN $kpi_values]) = 1
