SELECT hour_local, agent, queue, count(*) AS n_reads, count(DISTINCT $kpi_values) AS n_versions,
    min(response_id) AS first_response_id, first(received ORDER BY response_id, pos) AS first_received,
    max(response_id) AS last_response_id, last(received ORDER BY response_id, pos) AS last_received
FROM ($decode_frames) WHERE reject_reason IS NULL
GROUP BY hour_local, agent, queue HAVING n_versions > 1
