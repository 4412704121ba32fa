WITH delays AS (
    SELECT queue, (date_diff('microsecond', interval_start_utc, arrived_at_utc) - 1800000000) // 1000000 AS delay_s
    FROM ($usable_rows)
),
ranked AS (SELECT *, cume_dist() OVER (PARTITION BY queue ORDER BY delay_s) AS covered FROM delays)
SELECT queue, count(*) AS n_rows, count(*) FILTER (delay_s > 7200) AS n_beyond_lookback,
    min(delay_s) FILTER (covered >= 0.9) AS p90_s, min(delay_s) FILTER (covered >= 0.99) AS p99_s,
    min(delay_s) FILTER (covered >= 0.999) AS p999_s, max(delay_s) AS max_s
FROM ranked GROUP BY queue
