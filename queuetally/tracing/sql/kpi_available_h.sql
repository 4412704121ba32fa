SELECT hour_local, agent, queue, available_h, t_available
FROM ($history_with_sums)
