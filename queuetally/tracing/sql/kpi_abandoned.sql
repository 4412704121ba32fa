SELECT hour_local, agent, queue, abandoned, n_abandoned
FROM ($history_with_sums)
