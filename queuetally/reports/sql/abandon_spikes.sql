WITH hours AS (SELECT queue, hour_local, sum(calls) AS offered, sum(n_abandoned) AS lost FROM ($activity) GROUP BY ALL),
spikes AS (
    SELECT *, sum(offered) OVER week_before AS usual_offered, sum(lost) OVER week_before AS usual_lost
    FROM hours
    WINDOW week_before AS (
        PARTITION BY queue ORDER BY hour_local RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
    QUALIFY offered >= 10 AND usual_offered >= 50 AND usual_lost > 0
        AND lost * usual_offered >= 2 * usual_lost * offered
)
SELECT queue, min(hour_local) AS first_hour, count(*) AS n_hours,
    sum(offered)::BIGINT AS received, sum(lost)::BIGINT AS abandoned
FROM (
    SELECT *, hour_local - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY queue ORDER BY hour_local) AS run
        FROM spikes
)
GROUP BY queue, run
