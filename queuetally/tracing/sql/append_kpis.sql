WITH batch AS ($probe_batch)
FROM agent_hourly_kpi UNION ALL ($appended_batch)
