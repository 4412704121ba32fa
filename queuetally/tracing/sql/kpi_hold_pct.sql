SELECT hour_local, agent, queue, hold_pct, t_talk, t_hold
FROM ($history_with_sums)
