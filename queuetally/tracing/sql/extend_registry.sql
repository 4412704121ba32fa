SELECT agent, added FROM ($update_agent_registry)
