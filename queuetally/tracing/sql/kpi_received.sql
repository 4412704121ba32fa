SELECT hour_local, agent, queue, received, n_answered, n_abandoned
FROM ($history_with_sums)
