SELECT agent, normal_id, n_rows, first(agent) OVER (spellings ORDER BY n_rows DESC, agent) AS main_spelling,
    agent IN ($registered_agents) AS registered
FROM (SELECT agent, lower($stripped_agent) AS normal_id, count(*) AS n_rows FROM ($usable_rows) GROUP BY ALL)
WINDOW spellings AS (PARTITION BY normal_id)
QUALIFY count(*) OVER spellings > 1
