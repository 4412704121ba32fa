FROM agent_hourly_kpi
WHERE NOT (hour_local::DATE BETWEEN '2025-08-11' AND '2025-08-17' AND queue IN (SELECT queue FROM queues))
UNION ALL
SELECT *, TIMESTAMP '2025-09-01 15:00:00' FROM ($hourly_agent_kpis)
WHERE hour_local::DATE BETWEEN '2025-08-11' AND '2025-08-17'
