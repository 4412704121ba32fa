SELECT queue, period_start_local, sum(calls)::BIGINT AS received, sum(n_abandoned)::BIGINT AS abandoned,
    (round(10000 * abandoned / nullif(received, 0))::BIGINT * 0.01)::DECIMAL(18, 2) AS abandon_pct,
    (sum(t_talk) // nullif(sum(n_answered), 0))::BIGINT AS avg_talk_s,
    (sum(t_answered_wait) // nullif(sum(n_answered), 0))::BIGINT AS avg_wait_answered_s
FROM (SELECT *, slot_local - INTERVAL 30 MINUTE * unnest(range(4)) AS period_start_local FROM ($activity))
GROUP BY queue, period_start_local
