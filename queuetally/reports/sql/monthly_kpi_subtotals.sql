WITH levelled AS (
    SELECT *, unnest(['queue', 'provider', 'line', 'total']) AS level,
        regexp_extract(queue, '(?s)^([^_]*)_?(.*)', ['provider', 'line']) AS parts
    FROM ($usable_rows)
)
SELECT month_start, level, provider, line, n_agents, $call_kpis
FROM (
    SELECT date_trunc('month', date_local)::DATE AS month_start, level,
        if(level IN ('queue', 'provider'), parts.provider, '*') AS provider,
        if(level IN ('queue', 'line'), parts.line, '*') AS line,
        count(DISTINCT agent) AS n_agents, $counter_sums
    FROM levelled GROUP BY ALL
)
