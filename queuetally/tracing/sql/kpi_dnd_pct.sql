SELECT hour_local, agent, queue, dnd_pct, t_available, t_dnd, t_on_any_acd
FROM ($history_with_sums)
