SELECT * FROM ($probe_batch) ANTI JOIN agent_hourly_kpi USING (hour_local, agent, queue)
