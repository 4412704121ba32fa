SELECT date_trunc('hour', interval_start_utc) AS hour_utc, agent, queue, count(*) AS n_rows, $counter_sums
FROM ($usable_rows) GROUP BY ALL
