SELECT interval_start_utc, agent, queue, t_hold, t_talk, hold_pct FROM (SELECT *, $call_kpis FROM ($usable_rows))
