SELECT agent FROM ($known_agents)
