SELECT interval_start_utc, agent, queue,
    coalesce(sum(n_answered) FILTER (is_summary), 0)::BIGINT AS summary_answered,
    coalesce(sum(n_answered) FILTER (NOT is_summary), 0)::BIGINT AS channel_answered,
    coalesce(sum(n_abandoned) FILTER (is_summary), 0)::BIGINT AS summary_abandoned,
    coalesce(sum(n_abandoned) FILTER (NOT is_summary), 0)::BIGINT AS channel_abandoned,
    coalesce(sum(t_talk) FILTER (is_summary), 0)::BIGINT AS summary_talk_s,
    coalesce(sum(t_talk) FILTER (NOT is_summary), 0)::BIGINT AS channel_talk_s
FROM ($source_rows)
WHERE hkey4 = '*' AND hkey3 IS NOT NULL AND interval_start_utc IS NOT NULL AND has_agent AND has_queue
GROUP BY interval_start_utc, agent, queue
HAVING NOT bool_and(is_summary)
    AND [summary_answered, summary_abandoned, summary_talk_s] != [channel_answered, channel_abandoned, channel_talk_s]
