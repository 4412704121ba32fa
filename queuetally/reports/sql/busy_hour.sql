WITH used AS ($activity),
days AS (SELECT queue, date_local, sum(calls)::BIGINT AS day_received FROM used GROUP BY ALL HAVING day_received > 0),
candidates AS (SELECT *, date_local + INTERVAL 30 MINUTE * unnest(range(47)) AS busy_start FROM days)
SELECT candidates.queue, candidates.date_local, busy_start, coalesce(sum(calls), 0)::BIGINT AS received,
    coalesce(sum(n_abandoned), 0)::BIGINT AS abandoned, count(DISTINCT agent) AS n_agents, day_received
FROM candidates LEFT JOIN used ON used.queue = candidates.queue AND used.date_local = candidates.date_local
    AND start_local >= busy_start AND start_local < busy_start + INTERVAL 1 HOUR
GROUP BY candidates.queue, candidates.date_local, busy_start, day_received
QUALIFY row_number() OVER (PARTITION BY candidates.queue, candidates.date_local ORDER BY received DESC, busy_start) = 1
