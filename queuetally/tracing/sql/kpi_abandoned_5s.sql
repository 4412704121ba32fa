SELECT hour_local, agent, queue, abandoned_5s, n_abandoned_sl1
FROM ($history_with_sums)
