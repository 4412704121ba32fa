SELECT interval_start_utc, count(*) AS n_rows, date_trunc('hour', interval_start_utc) AS hour_utc
FROM interval_stats GROUP BY ALL
