SELECT date_local, queue, count(DISTINCT agent) AS n_agents, count(DISTINCT agent) FILTER (unlisted) AS n_unlisted,
    sum(calls)::BIGINT AS received, coalesce(sum(calls) FILTER (unlisted), 0)::BIGINT AS unlisted_received,
    (round(10000 * unlisted_received / nullif(received, 0))::BIGINT * 0.01)::DECIMAL(18, 2) AS unlisted_pct
FROM (SELECT *, agent NOT IN (FROM agent_allowlist) AS unlisted FROM ($usable_rows)) GROUP BY date_local, queue
