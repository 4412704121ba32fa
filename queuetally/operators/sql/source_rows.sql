-- Every source row with its local calendar, its calls, and flags for the parts of its key.
SELECT *,
    interval_start_utc - INTERVAL 5 HOUR AS start_local,
    date_trunc('hour', start_local) AS hour_local,
    time_bucket(INTERVAL 30 MINUTE, start_local) AS slot_local,
    start_local::DATE AS date_local,
    date_trunc('week', start_local)::DATE AS week_start,
    coalesce(n_answered, 0) + coalesce(n_abandoned, 0) AS calls,
    coalesce(hkey3 = '*' AND hkey4 = '*', false) AS is_summary,
    coalesce(NOT regexp_full_match(agent, $missing_text), false) AS has_agent,
    coalesce(NOT regexp_full_match(queue, $missing_text), false) AS has_queue
FROM interval_stats
