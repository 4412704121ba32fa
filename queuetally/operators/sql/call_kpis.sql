-- The eight call KPIs over the sums. Hundredths come from one division, in which a tie is exact.
n_answered + n_abandoned AS received,
n_answered AS answered,
n_abandoned AS abandoned,
n_abandoned_sl1 AS abandoned_5s,
t_talk // nullif(n_answered, 0) AS avg_talk_s,
(round(10000 * t_hold / nullif(t_talk, 0))::BIGINT * 0.01)::DECIMAL(18, 2) AS hold_pct,
t_answered_wait // nullif(n_answered, 0) AS avg_wait_answered_s,
t_abandoned_wait // nullif(n_abandoned, 0) AS avg_wait_abandoned_s
