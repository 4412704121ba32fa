SELECT queue, hwm_local,
    strftime(ranges.start_utc, '%Y-%m-%d %H:%M:%S') AS start_utc,
    strftime(ranges.end_utc, '%Y-%m-%d %H:%M:%S') AS end_utc,
    count(*) FILTER (is_summary AND interval_start_utc BETWEEN ranges.start_utc AND ranges.end_utc) AS n_probe_rows,
    count(*) FILTER (is_summary AND interval_start_utc BETWEEN '2025-08-01 05:00:00' AND ranges.end_utc)
        AS n_backfill_rows
FROM ($probe_ranges) ranges LEFT JOIN ($source_rows) USING (queue)
GROUP BY ALL
