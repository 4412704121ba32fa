SELECT hour_local, agent, queue, logged_in_h, t_logged_in
FROM ($history_with_sums)
