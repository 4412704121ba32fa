SELECT week_start, queue, row_number() OVER (board ORDER BY answered DESC, talk_s, agent) AS place, agent, answered,
    talk_s,
    (round(10000 * answered / sum(answered) OVER board)::BIGINT * 0.01)::DECIMAL(18, 2) AS share_pct
FROM (
    SELECT week_start, queue, agent, sum(n_answered)::BIGINT AS answered, sum(t_talk)::BIGINT AS talk_s
    FROM ($activity) GROUP BY ALL HAVING answered > 0
)
WINDOW board AS (PARTITION BY week_start, queue)
QUALIFY place <= 5
