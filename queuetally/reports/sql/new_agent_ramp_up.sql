WITH used AS (
    SELECT *, min(date_local) OVER (PARTITION BY agent) AS first_date,
        first_date >= min(date_local) OVER () + 7 AS is_newcomer
    FROM ($activity)
),
established AS (
    SELECT queue, (sum(t_talk) // nullif(sum(n_answered), 0))::BIGINT AS established_avg_talk_s
    FROM used WHERE NOT is_newcomer GROUP BY queue
)
SELECT queue, (date_local - first_date) // 7 AS tenure_week, count(DISTINCT agent) AS n_agents,
    sum(n_answered)::BIGINT AS answered, (sum(t_talk) // nullif(sum(n_answered), 0))::BIGINT AS avg_talk_s,
    established_avg_talk_s
FROM used LEFT JOIN established USING (queue) WHERE is_newcomer GROUP BY ALL
