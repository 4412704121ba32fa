SELECT hour_local, agent, queue, dnd_h, t_dnd
FROM ($history_with_sums)
