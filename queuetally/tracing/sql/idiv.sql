SELECT interval_start_utc, agent, queue, t_talk, n_answered, avg_talk_s FROM (SELECT *, $call_kpis FROM ($usable_rows))
