SELECT hour_local, agent, queue, talk_pct, t_available, t_on_acd, t_on_other_acd, t_dnd, t_on_any_acd
FROM ($history_with_sums)
