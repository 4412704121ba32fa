WITH used AS (FROM ($activity) WHERE t_logged_in > 0),
openings AS (
    SELECT agent, slot_local AS shift_start FROM (SELECT DISTINCT agent, slot_local FROM used)
    QUALIFY coalesce(slot_local - lag(slot_local) OVER (PARTITION BY agent ORDER BY slot_local) > INTERVAL 2 HOUR, true)
),
shifts AS (
    SELECT used.agent, shift_start, max(slot_local) + INTERVAL 30 MINUTE AS shift_end,
        count(DISTINCT slot_local) AS n_slots, count(DISTINCT queue) AS n_queues, sum(n_answered)::BIGINT AS answered
    FROM used ASOF JOIN openings ON used.agent = openings.agent AND slot_local >= shift_start GROUP BY ALL
)
SELECT *, date_diff('minute', lag(shift_end) OVER (PARTITION BY agent ORDER BY shift_start),
    shift_start) AS rest_minutes
FROM shifts
