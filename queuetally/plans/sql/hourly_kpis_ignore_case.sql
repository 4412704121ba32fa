WITH folded_stats AS (
    SELECT * REPLACE (
        lower(rtrim(agent, ' ')) AS agent, lower(rtrim(queue, ' ')) AS queue,
        rtrim(hkey3, ' ') AS hkey3, rtrim(hkey4, ' ') AS hkey4
    ) FROM interval_stats
),
folded_queues AS (SELECT lower(rtrim(queue, ' ')) AS queue FROM queues)
FROM (WITH interval_stats AS (FROM folded_stats), queues AS (FROM folded_queues) FROM ($hourly_agent_kpis))
