SELECT hour_local, agent, queue, $kpis, n_rows
FROM (
    SELECT hour_local, agent, queue, count(*) AS n_rows, $counter_sums
    FROM ($usable_rows) SEMI JOIN queues USING (queue) GROUP BY ALL
)
