SELECT DISTINCT ON (hour_local, agent, queue) * EXCLUDE (reject_reason)
FROM ($decode_frames) WHERE reject_reason IS NULL ORDER BY response_id, pos
