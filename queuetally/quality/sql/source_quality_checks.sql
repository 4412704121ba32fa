SELECT arrived_at_utc::DATE AS arrival_date, count(*) AS n_rows,
    count(*) FILTER (interval_start_utc IS NULL OR NOT has_agent OR NOT has_queue) AS missing_key,
    count(*) FILTER (start_local != slot_local) AS off_grid,
    count(*) FILTER (list_count(counters) < 19) AS null_counter,
    count(*) FILTER (list_min(counters) < 0) AS negative_counter,
    count(*) FILTER (list_count([t_on_acd, t_on_other_acd]) = 1) AS one_sided_talk,
    count(*) FILTER (n_abandoned_sl1 > n_abandoned) AS short_abandons_exceed,
    count(*) FILTER (n_out_acd > n_out OR t_out_acd > t_out) AS outbound_exceeds,
    count(*) FILTER (t_logged_in > 1800) AS overlong_login,
    count(*) FILTER (
        t_logged_in != t_available + t_on_acd + t_on_other_acd + t_dnd + t_acw + t_on_non_acd + t_not_available
    ) AS states_mismatch
FROM (SELECT *, list_value(*COLUMNS('^[nt]_')) AS counters FROM ($source_rows)) GROUP BY ALL
