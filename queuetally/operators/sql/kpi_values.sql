-- The 21 KPI columns of a row as one comparable list.
[received, answered, abandoned, abandoned_5s, avg_talk_s, hold_pct, avg_wait_answered_s, avg_wait_abandoned_s,
    available_h, talk_h, dnd_h, acw_h, unavailable_h, logged_in_h, acd_h, available_pct, talk_pct, dnd_pct,
    manual_out_calls, manual_out_h, avg_manual_out_s]
