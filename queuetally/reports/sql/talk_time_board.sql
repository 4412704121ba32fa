WITH days AS (
    SELECT week_start, queue, agent, isodow(date_local) AS day, sum(n_answered) AS calls, sum(t_talk) AS talk,
        (talk // nullif(sum(n_answered), 0))::BIGINT AS mean_s
    FROM ($activity) GROUP BY week_start, queue, agent, day
)
SELECT week_start, queue, agent, sum(calls)::BIGINT AS answered,
    max(mean_s) FILTER (day = 1) AS mon_s, max(mean_s) FILTER (day = 2) AS tue_s, max(mean_s) FILTER (day = 3) AS wed_s,
    max(mean_s) FILTER (day = 4) AS thu_s, max(mean_s) FILTER (day = 5) AS fri_s, max(mean_s) FILTER (day = 6) AS sat_s,
    max(mean_s) FILTER (day = 7) AS sun_s, (sum(talk) // nullif(sum(calls), 0))::BIGINT AS week_s
FROM days GROUP BY ALL
