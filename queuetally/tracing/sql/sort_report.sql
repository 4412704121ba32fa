SELECT row_number() OVER (ORDER BY queue_ord, hour_local NULLS FIRST, agent NULLS FIRST, loaded_at NULLS FIRST,
        received NULLS FIRST, answered NULLS FIRST, abandoned NULLS FIRST,
        abandoned_5s NULLS FIRST, avg_talk_s NULLS FIRST, hold_pct NULLS FIRST,
        avg_wait_answered_s NULLS FIRST, avg_wait_abandoned_s NULLS FIRST, available_h NULLS FIRST,
        talk_h NULLS FIRST, dnd_h NULLS FIRST, acw_h NULLS FIRST,
        unavailable_h NULLS FIRST, logged_in_h NULLS FIRST, acd_h NULLS FIRST,
        available_pct NULLS FIRST, talk_pct NULLS FIRST, dnd_pct NULLS FIRST,
        manual_out_calls NULLS FIRST, manual_out_h NULLS FIRST, avg_manual_out_s NULLS FIRST
    ) AS position,
    agent_hourly_kpi.*, queue_ord
FROM agent_hourly_kpi JOIN queues USING (queue)
