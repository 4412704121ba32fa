WITH arrived AS (
    SELECT *, greatest(date_trunc('hour', arrived_at_utc - INTERVAL 1 MICROSECOND) - INTERVAL 4 HOUR,
        TIMESTAMP '2025-07-28') AS cycle_local
    FROM ($usable_rows) SEMI JOIN queues USING (queue) SEMI JOIN agent_allowlist USING (agent)
),
readings AS (
    SELECT hour_local, agent, queue, cycle_local, sum(n_answered) + sum(n_abandoned) AS calls FROM arrived GROUP BY ALL
),
stored AS (
    SELECT hour_local, agent, queue, cycle_local AS stored_in FROM readings
    WINDOW earlier AS (
        PARTITION BY queue ORDER BY cycle_local RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
    QUALIFY cycle_local = min(cycle_local) OVER (PARTITION BY hour_local, agent, queue)
        AND coalesce(hour_local >= max(hour_local) OVER earlier - INTERVAL 2 HOUR, true)
),
cycles AS (
    SELECT queue,
        unnest(generate_series(TIMESTAMP '2025-07-28', TIMESTAMP '2025-09-02 03:00:00', INTERVAL 1 HOUR)) AS cycle_local
    FROM queues
)
SELECT cycle_local, queue, if(count(agent) = 0, 'empty', 'ok') AS status, count(agent) AS total,
    count(*) FILTER (stored_in = cycle_local) AS inserted,
    count(*) FILTER (stored_in < cycle_local) AS duplicates,
    count(agent) FILTER (stored_in IS NULL) AS too_late,
    coalesce(sum(calls) FILTER (stored_in = cycle_local), 0)::BIGINT AS received,
    max(max(hour_local) FILTER (stored_in = cycle_local)) OVER (PARTITION BY queue ORDER BY cycle_local) AS latest_hour
FROM cycles LEFT JOIN (FROM readings LEFT JOIN stored USING (hour_local, agent, queue)) USING (queue, cycle_local)
GROUP BY cycle_local, queue
