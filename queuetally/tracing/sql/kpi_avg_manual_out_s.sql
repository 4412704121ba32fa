SELECT hour_local, agent, queue, avg_manual_out_s, n_out, n_out_acd, t_out, t_out_acd
FROM ($history_with_sums)
