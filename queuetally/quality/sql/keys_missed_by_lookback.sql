SELECT hour_local, agent, queue, date_sub('hour', hour_local, hwm_local) AS hours_behind, received,
    agent IN ($registered_agents) AS registered
FROM ($hourly_agent_kpis) JOIN ($probe_ranges) USING (queue) ANTI JOIN agent_hourly_kpi USING (hour_local, agent, queue)
WHERE hours_behind > 2
