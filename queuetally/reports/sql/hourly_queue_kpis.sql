SELECT hour_local, queue, n_agents, $kpis
FROM (SELECT hour_local, queue, count(DISTINCT agent) AS n_agents, $counter_sums FROM ($usable_rows) GROUP BY ALL)
