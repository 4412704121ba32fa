SELECT hour_local, agent, queue, talk_h, t_on_acd, t_on_other_acd
FROM ($history_with_sums)
