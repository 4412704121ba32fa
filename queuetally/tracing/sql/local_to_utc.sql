SELECT hour_local, count(*) AS n_rows, hour_local + INTERVAL 5 HOUR AS hour_utc FROM agent_hourly_kpi GROUP BY ALL
