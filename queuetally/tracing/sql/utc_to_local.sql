SELECT interval_start_utc, count(*) AS n_rows, start_local FROM ($source_rows) GROUP BY ALL
