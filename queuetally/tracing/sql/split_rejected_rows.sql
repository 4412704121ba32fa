FROM ($decode_frames) WHERE reject_reason IS NOT NULL
UNION ALL BY NAME
SELECT hour_local, agent, queue, $kpis, 'null_key' AS reject_reason
FROM (
    SELECT hour_local, agent, queue, $counter_sums FROM ($source_rows)
    WHERE is_summary AND NOT (has_agent AND has_queue AND hour_local IS NOT NULL)
    GROUP BY ALL
)
