SELECT queue, strftime(min(interval_start_utc), '%Y-%m-%d %H:%M:%S') AS start_utc,
    strftime(max(interval_start_utc), '%Y-%m-%d %H:%M:%S') AS end_utc
FROM ($usable_rows) GROUP BY queue
