SELECT hour_local, agent, queue, manual_out_h, t_out, t_out_acd
FROM ($history_with_sums)
