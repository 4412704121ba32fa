SELECT id AS agent FROM (SELECT $stripped_agent AS id FROM agent_registry) WHERE id != ''
