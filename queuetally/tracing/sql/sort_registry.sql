SELECT row_number() OVER (ORDER BY agent) AS position, agent FROM ($known_agents)
