-- All 21 KPIs over the sums.
$call_kpis,
(round(t_available / 36)::BIGINT * 0.01)::DECIMAL(18, 2) AS available_h,
(round((t_on_acd + t_on_other_acd) / 36)::BIGINT * 0.01)::DECIMAL(18, 2) AS talk_h,
(round(t_dnd / 36)::BIGINT * 0.01)::DECIMAL(18, 2) AS dnd_h,
(round(t_acw / 36)::BIGINT * 0.01)::DECIMAL(18, 2) AS acw_h,
(round((t_on_non_acd + t_not_available) / 36)::BIGINT * 0.01)::DECIMAL(18, 2) AS unavailable_h,
(round(t_logged_in / 36)::BIGINT * 0.01)::DECIMAL(18, 2) AS logged_in_h,
(round((t_available + t_on_any_acd + t_dnd) / 36)::BIGINT * 0.01)::DECIMAL(18, 2) AS acd_h,
(round(10000 * t_available / nullif(t_available + t_on_any_acd + t_dnd, 0))::BIGINT * 0.01)
    ::DECIMAL(18, 2) AS available_pct,
(round(10000 * (t_on_acd + t_on_other_acd) / nullif(t_available + t_on_any_acd + t_dnd, 0))::BIGINT * 0.01)
    ::DECIMAL(18, 2) AS talk_pct,
(round(10000 * t_dnd / nullif(t_available + t_on_any_acd + t_dnd, 0))::BIGINT * 0.01)
    ::DECIMAL(18, 2) AS dnd_pct,
n_out - n_out_acd AS manual_out_calls,
(round((t_out - t_out_acd) / 36)::BIGINT * 0.01)::DECIMAL(18, 2) AS manual_out_h,
(t_out - t_out_acd) // nullif(n_out - n_out_acd, 0) AS avg_manual_out_s
