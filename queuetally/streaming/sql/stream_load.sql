WITH arrived AS (
    SELECT *, date_trunc('hour',
        arrived_at_utc - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR - INTERVAL 5 HOUR AS loaded_at
    FROM ($usable_rows) SEMI JOIN queues USING (queue) SEMI JOIN agent_allowlist USING (agent)
),
first_cycles AS (
    FROM (SELECT hour_local, agent, queue, loaded_at, $counter_sums FROM arrived GROUP BY ALL)
    QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY hour_local, agent, queue)
)
SELECT hour_local, agent, queue, $kpis, loaded_at FROM first_cycles
WINDOW earlier AS (PARTITION BY queue ORDER BY loaded_at RANGE BETWEEN UNBOUNDED PRECEDING
    AND INTERVAL 1 HOUR PRECEDING)
QUALIFY coalesce(hour_local >= max(hour_local) OVER earlier - INTERVAL 2 HOUR, true)
