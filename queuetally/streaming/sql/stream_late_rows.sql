WITH lagged AS (
    SELECT *, date_diff('hour', hour_local, max(hour_local) OVER earlier) AS lag_hours
    FROM ($usable_rows)
    WINDOW earlier AS (
        PARTITION BY queue ORDER BY arrived_at_utc RANGE BETWEEN UNBOUNDED PRECEDING
            AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT queue, hour_local, count(*) AS n_late_rows, sum(calls)::BIGINT AS late_received, max(lag_hours) AS max_lag_hours
FROM lagged WHERE lag_hours > 2 GROUP BY ALL
