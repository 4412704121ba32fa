-- The decoded rows that a load of the listed queues' responses appends.
FROM ($decode_frames) ANTI JOIN agent_hourly_kpi USING (hour_local, agent, queue)
WHERE reject_reason IS NULL AND response_id IN (SELECT response_id FROM frames SEMI JOIN queues USING (queue))
QUALIFY row_number() OVER (PARTITION BY hour_local, agent, queue ORDER BY response_id, pos) = 1
