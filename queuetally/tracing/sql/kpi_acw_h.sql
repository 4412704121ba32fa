SELECT hour_local, agent, queue, acw_h, t_acw
FROM ($history_with_sums)
