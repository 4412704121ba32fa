SELECT hour_local, agent, queue, avg_talk_s, n_answered, t_talk
FROM ($history_with_sums)
