SELECT queue, max(hour_local) AS hwm_local, hwm_local - INTERVAL 2 HOUR AS resume_local
FROM agent_hourly_kpi GROUP BY queue
