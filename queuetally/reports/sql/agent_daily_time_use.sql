WITH slots AS (
    SELECT agent, date_local, list(queue) AS queue_names, max(t_logged_in) AS logged_in, max(t_available) AS available,
        max(t_on_acd + t_on_other_acd) AS talk, max(t_dnd) AS dnd, max(t_acw) AS acw,
        max(t_on_non_acd + t_not_available) AS unavailable
    FROM ($activity) GROUP BY agent, date_local, slot_local
)
SELECT agent, date_local, list_unique(flatten(list(queue_names)))::BIGINT AS n_queues,
    sum(logged_in)::BIGINT AS logged_in_s, sum(available)::BIGINT AS available_s, sum(talk)::BIGINT AS talk_s,
    sum(dnd)::BIGINT AS dnd_s, sum(acw)::BIGINT AS acw_s, sum(unavailable)::BIGINT AS unavailable_s,
    (round(10000 * (talk_s + acw_s) / nullif(talk_s + acw_s + available_s, 0))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS occupancy_pct
FROM slots GROUP BY agent, date_local
