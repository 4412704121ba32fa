SELECT queue, agent, answered, avg_talk_s,
    ((sum(talk) OVER peers - talk) // nullif(sum(answered) OVER peers - answered, 0))::BIGINT AS peer_avg_talk_s,
    (rank() OVER (peers ORDER BY avg_talk_s) - 1) / nullif(count(*) OVER peers - 1, 0) AS faster_share
FROM (
    SELECT queue, agent, sum(n_answered)::BIGINT AS answered, sum(t_talk)::BIGINT AS talk,
        talk // nullif(answered, 0) AS avg_talk_s
    FROM ($activity) GROUP BY queue, agent HAVING answered > 0
)
WINDOW peers AS (PARTITION BY queue)
