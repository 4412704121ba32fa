WITH RECURSIVE links AS (SELECT DISTINCT agent, queue FROM ($usable_rows) WHERE n_answered > 0),
neighbours AS (SELECT DISTINCT a.queue, b.queue AS other FROM links a JOIN links b USING (agent)),
reachable AS (
    FROM neighbours
    UNION
    SELECT reachable.queue, neighbours.other FROM reachable JOIN neighbours ON reachable.other = neighbours.queue
),
pools AS (SELECT queue, min(other) AS pool FROM reachable GROUP BY queue),
members AS (
    SELECT 'queue' AS kind, queue AS member, pool FROM pools
    UNION
    SELECT 'agent', agent, pool FROM links JOIN pools USING (queue)
)
SELECT *, count(*) FILTER (kind = 'queue') OVER (PARTITION BY pool) AS n_queues,
    count(*) FILTER (kind = 'agent') OVER (PARTITION BY pool) AS n_agents
FROM members
