SELECT * FROM ($probe_batch) SEMI JOIN agent_hourly_kpi USING (hour_local, agent, queue)
