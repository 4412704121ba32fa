WITH checked AS (
    SELECT *, CASE
        WHEN length(agent) > 50 THEN 'agent'
        WHEN length(queue) > 50 THEN 'queue'
        WHEN received IS NULL THEN 'received'
        WHEN try_cast(received AS INTEGER) IS DISTINCT FROM received THEN 'received'
        WHEN try_cast(answered AS INTEGER) IS DISTINCT FROM answered THEN 'answered'
        WHEN try_cast(abandoned AS INTEGER) IS DISTINCT FROM abandoned THEN 'abandoned'
        WHEN try_cast(abandoned_5s AS INTEGER) IS DISTINCT FROM abandoned_5s THEN 'abandoned_5s'
        WHEN try_cast(avg_talk_s AS INTEGER) IS DISTINCT FROM avg_talk_s THEN 'avg_talk_s'
        WHEN abs(hold_pct) > 9999.99 THEN 'hold_pct'
        WHEN try_cast(avg_wait_answered_s AS INTEGER) IS DISTINCT FROM avg_wait_answered_s THEN 'avg_wait_answered_s'
        WHEN try_cast(avg_wait_abandoned_s AS INTEGER) IS DISTINCT FROM avg_wait_abandoned_s THEN 'avg_wait_abandoned_s'
        WHEN abs(available_h) > 9999.99 THEN 'available_h'
        WHEN abs(talk_h) > 9999.99 THEN 'talk_h'
        WHEN abs(dnd_h) > 9999.99 THEN 'dnd_h'
        WHEN abs(acw_h) > 9999.99 THEN 'acw_h'
        WHEN abs(unavailable_h) > 9999.99 THEN 'unavailable_h'
        WHEN abs(logged_in_h) > 9999.99 THEN 'logged_in_h'
        WHEN abs(acd_h) > 9999.99 THEN 'acd_h'
        WHEN abs(available_pct) > 9999.99 THEN 'available_pct'
        WHEN abs(talk_pct) > 9999.99 THEN 'talk_pct'
        WHEN abs(dnd_pct) > 9999.99 THEN 'dnd_pct'
        WHEN try_cast(manual_out_calls AS INTEGER) IS DISTINCT FROM manual_out_calls THEN 'manual_out_calls'
        WHEN abs(manual_out_h) > 9999.99 THEN 'manual_out_h'
        WHEN try_cast(avg_manual_out_s AS INTEGER) IS DISTINCT FROM avg_manual_out_s THEN 'avg_manual_out_s'
    END AS bad_column
    FROM ($hourly_agent_kpis) ANTI JOIN agent_hourly_kpi USING (hour_local, agent, queue)
)
SELECT * EXCLUDE (bad_column), if(bad_column IS NULL, 'inserted', 'rejected') AS outcome, bad_column,
    CASE WHEN bad_column IN ('agent', 'queue') THEN 'too_long'
        WHEN received IS NULL THEN 'null_value'
        WHEN bad_column IS NOT NULL THEN 'out_of_range'
    END AS reason
FROM checked
