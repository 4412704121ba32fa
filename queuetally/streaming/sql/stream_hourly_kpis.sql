WITH kept AS (
    FROM ($usable_rows) SEMI JOIN queues USING (queue)
    WHERE arrived_at_utc > interval_start_utc
        AND arrived_at_utc <= date_trunc('hour', interval_start_utc) + INTERVAL 3 HOUR
)
SELECT hour_local, agent, queue, $kpis
FROM (SELECT hour_local, agent, queue, $counter_sums FROM kept GROUP BY ALL)
WHERE hour_local + INTERVAL 3 HOUR <= (SELECT max(start_local) FROM kept)
