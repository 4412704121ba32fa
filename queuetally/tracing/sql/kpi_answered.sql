SELECT hour_local, agent, queue, answered, n_answered
FROM ($history_with_sums)
