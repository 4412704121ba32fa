-- The rows of the relation "batch" that a load at the clock appends.
SELECT *, TIMESTAMP '2025-09-01 15:00:00' AS loaded_at
FROM batch ANTI JOIN agent_hourly_kpi USING (hour_local, agent, queue)
