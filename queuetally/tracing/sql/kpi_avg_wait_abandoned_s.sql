SELECT hour_local, agent, queue, avg_wait_abandoned_s, n_abandoned, t_abandoned_wait
FROM ($history_with_sums)
