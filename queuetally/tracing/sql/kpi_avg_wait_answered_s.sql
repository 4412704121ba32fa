SELECT hour_local, agent, queue, avg_wait_answered_s, n_answered, t_answered_wait
FROM ($history_with_sums)
