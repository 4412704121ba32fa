SELECT agent, count(*) AS n_rows, $stripped_agent AS cleaned FROM agent_registry GROUP BY agent
