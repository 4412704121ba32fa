WITH stored_hours AS (SELECT DISTINCT queue, date_trunc('hour', hour_local) AS stored_hour FROM agent_hourly_kpi),
gaps AS (
    SELECT queue, stored_hour + INTERVAL 1 HOUR AS gap_start,
        lead(stored_hour) OVER (PARTITION BY queue ORDER BY stored_hour) AS gap_end
    FROM stored_hours QUALIFY gap_end > gap_start
)
SELECT gaps.queue, gap_start, gap_end, date_diff('hour', gap_start, gap_end) AS n_hours,
    count(calls) AS n_source_rows, coalesce(sum(calls), 0)::BIGINT AS received
FROM gaps LEFT JOIN (FROM ($source_rows) WHERE is_summary) source
    ON source.queue = gaps.queue AND start_local >= gap_start AND start_local < gap_end
GROUP BY ALL
