WITH batch AS (FROM ($probe_batch) SEMI JOIN agent_allowlist USING (agent))
FROM agent_hourly_kpi UNION ALL ($appended_batch)
