SELECT * FROM interval_stats WHERE interval_start_utc BETWEEN '2025-08-01 05:00:00' AND '2025-09-01 20:00:00'
