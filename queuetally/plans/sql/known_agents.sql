WITH registered AS ($registered_agents)
SELECT agent FROM registered
UNION ALL
SELECT agent FROM agent_allowlist WHERE NOT EXISTS (FROM registered)
