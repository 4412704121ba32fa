WITH first_loads AS (SELECT hour_local, agent, queue, min(loaded_at) AS loaded_at FROM agent_hourly_kpi GROUP BY ALL),
arrivals AS (SELECT *, arrived_at_utc - INTERVAL 5 HOUR AS arrived_at FROM ($usable_rows))
SELECT hour_local, agent, queue, loaded_at, count(*) AS n_rows, count(*) FILTER (arrived_at > loaded_at) AS n_late_rows,
    (sum(calls) FILTER (arrived_at > loaded_at))::BIGINT AS late_received, max(arrived_at) AS complete_at
FROM arrivals JOIN first_loads USING (hour_local, agent, queue)
GROUP BY hour_local, agent, queue, loaded_at HAVING n_late_rows > 0
