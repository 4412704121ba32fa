SELECT hour_local, agent, queue, unavailable_h, t_on_non_acd, t_not_available
FROM ($history_with_sums)
