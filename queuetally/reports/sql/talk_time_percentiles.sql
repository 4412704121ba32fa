WITH lengths AS (
    SELECT queue, n_answered, t_talk // nullif(n_answered, 0) AS talk_s FROM ($usable_rows)
    WHERE n_answered > 0 AND t_talk >= 0
),
ranked AS (
    SELECT *, sum(n_answered) OVER (PARTITION BY queue ORDER BY talk_s) / sum(n_answered) OVER (PARTITION BY queue)
        AS covered
    FROM lengths
)
SELECT queue, sum(n_answered)::BIGINT AS n_calls,
    min(talk_s) FILTER (covered >= 0.1) AS p10_s, min(talk_s) FILTER (covered >= 0.5) AS p50_s,
    min(talk_s) FILTER (covered >= 0.9) AS p90_s, min(talk_s) FILTER (covered >= 0.99) AS p99_s
FROM ranked GROUP BY queue
