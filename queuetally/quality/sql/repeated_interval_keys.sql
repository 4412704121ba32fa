SELECT interval_start_utc, agent, queue, count(*) AS n_rows, count(DISTINCT counters) AS n_versions,
    min(arrived_at_utc) AS first_arrival_utc, max(arrived_at_utc) AS last_arrival_utc,
    (sum(calls) - last(calls ORDER BY arrived_at_utc, calls))::BIGINT AS excess_received
FROM (SELECT *, list_value(*COLUMNS('^[nt]_')) AS counters FROM ($usable_rows))
GROUP BY interval_start_utc, agent, queue HAVING count(*) > 1
