WITH batch AS ($discovery_batch)
FROM agent_hourly_kpi UNION ALL ($appended_batch)
