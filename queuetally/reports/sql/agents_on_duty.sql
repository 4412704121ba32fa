WITH duties AS (SELECT DISTINCT agent, queue, slot_local FROM ($usable_rows) WHERE t_logged_in > 0),
spread AS (SELECT agent, slot_local, count(*) AS n_queues FROM duties GROUP BY ALL),
carried AS (SELECT agent, queue, slot_local + INTERVAL 30 MINUTE AS slot_local, true AS stayed FROM duties)
SELECT queue, slot_local, count(*) AS n_agents, count(*) FILTER (n_queues = 1) AS n_dedicated,
    count(*) - count(stayed) AS n_joined, sum(1 / n_queues) AS effective_agents
FROM duties JOIN spread USING (agent, slot_local) LEFT JOIN carried USING (agent, queue, slot_local) GROUP BY ALL
