WITH used AS ($activity),
calendar AS (
    SELECT queue, unnest(generate_series(min(date_local), max(date_local), INTERVAL 1 DAY))::DATE AS date_local
    FROM used GROUP BY queue
),
weeks AS (
    SELECT queue, date_local, coalesce(sum(calls), 0)::BIGINT AS received,
        coalesce(sum(sum(calls)) OVER seven_days, 0)::BIGINT AS received_7d,
        sum(sum(n_abandoned)) OVER seven_days AS abandoned_7d,
        sum(sum(t_talk)) OVER seven_days // nullif(sum(sum(n_answered)) OVER seven_days, 0) AS talk_7d,
        count(*) OVER seven_days = 7 AS is_full
    FROM calendar LEFT JOIN used USING (queue, date_local) GROUP BY queue, date_local
    WINDOW seven_days AS (PARTITION BY queue ORDER BY date_local ROWS 6 PRECEDING)
)
SELECT weeks.queue, weeks.date_local, weeks.received, weeks.received_7d,
    (round(10000 * weeks.abandoned_7d / nullif(weeks.received_7d, 0))::BIGINT * 0.01)::DECIMAL(18, 2) AS abandon_pct_7d,
    weeks.talk_7d::BIGINT AS avg_talk_s_7d,
    (round(10000 * (weeks.received_7d - earlier.received_7d) / nullif(earlier.received_7d, 0))::BIGINT * 0.01)
        ::DECIMAL(18, 2) AS change_pct
FROM weeks LEFT JOIN weeks earlier
    ON earlier.queue = weeks.queue AND earlier.date_local = weeks.date_local - 7 AND earlier.is_full
