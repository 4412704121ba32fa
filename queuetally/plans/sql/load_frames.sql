FROM agent_hourly_kpi
UNION ALL
SELECT * EXCLUDE (response_id, pos, reject_reason), TIMESTAMP '2025-09-01 15:00:00' FROM ($response_inserts)
