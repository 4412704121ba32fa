SELECT hour_local, agent, queue, manual_out_calls, n_out, n_out_acd
FROM ($history_with_sums)
