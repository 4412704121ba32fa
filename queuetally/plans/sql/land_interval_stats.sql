SELECT arrived_at_utc::DATE AS arrival_date,
    CASE WHEN interval_start_utc IS NULL THEN 'no_start' WHEN NOT has_queue THEN 'no_queue'
        WHEN NOT has_agent THEN 'no_agent' WHEN is_summary THEN 'summary' ELSE 'detail' END AS outcome,
    count(*) AS n_rows, count(DISTINCT interval_start_utc::DATE) AS n_start_dates,
    coalesce(sum(n_answered), 0)::BIGINT AS answered
FROM ($source_rows) GROUP BY ALL
