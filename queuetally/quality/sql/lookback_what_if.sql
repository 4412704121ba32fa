WITH keys AS (
    SELECT hour_local, agent, queue, sum(calls) AS calls,
        min(date_trunc('hour', arrived_at_utc - INTERVAL 1 MICROSECOND)) AS cycle
    FROM ($usable_rows) GROUP BY ALL
),
cycles AS (SELECT queue, cycle, max(hour_local) AS latest FROM keys GROUP BY ALL),
marked AS (
    SELECT *, (SELECT max(latest) FROM cycles WHERE cycles.queue = keys.queue AND cycles.cycle < keys.cycle) AS mark
    FROM keys
),
tried AS (SELECT *, unnest([0, 1, 2, 4, 8, 24, 48, 96])::BIGINT AS lookback_hours FROM marked)
SELECT queue, lookback_hours, count(*) AS n_keys, count(*) FILTER (missed) AS n_missed,
    coalesce(sum(calls) FILTER (missed), 0)::BIGINT AS missed_received,
    (round(10000 * n_missed / n_keys)::BIGINT * 0.01)::DECIMAL(18, 2) AS missed_pct
FROM (SELECT *, hour_local < mark - INTERVAL 1 HOUR * lookback_hours AS missed FROM tried)
GROUP BY queue, lookback_hours
