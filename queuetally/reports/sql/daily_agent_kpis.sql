SELECT date_local, agent, queue, n_hours, $kpis
FROM (SELECT date_local, agent, queue, count(DISTINCT hour_local) AS n_hours, $counter_sums
    FROM ($usable_rows) GROUP BY ALL)
