SELECT interval_start_utc, agent, queue, t_logged_in,
    (round(t_logged_in / 36)::BIGINT * 0.01)::DECIMAL(18, 2) AS logged_in_h
FROM ($usable_rows)
