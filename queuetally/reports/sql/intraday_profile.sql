WITH used AS (SELECT *, isodow(date_local) AS weekday, hour(hour_local) AS hour_of_day FROM ($usable_rows)),
dates AS (SELECT unnest(generate_series(min(date_local), max(date_local), INTERVAL 1 DAY)) AS day FROM used),
grid AS (
    SELECT queue, slot // 24 + 1 AS weekday, slot % 24 AS hour_of_day
    FROM (SELECT queue, unnest(range(168)) AS slot FROM used GROUP BY queue)
),
cells AS (
    SELECT queue, weekday, hour_of_day, coalesce(sum(calls), 0)::BIGINT AS received,
        (SELECT count(*) FROM dates WHERE isodow(day) = grid.weekday) AS n_days
    FROM grid LEFT JOIN used USING (queue, weekday, hour_of_day) GROUP BY queue, weekday, hour_of_day
)
SELECT *, received / nullif(n_days, 0) AS mean_received,
    received / nullif(sum(received) OVER (PARTITION BY queue), 0) AS week_share
FROM cells
