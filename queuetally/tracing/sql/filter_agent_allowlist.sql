SELECT * FROM interval_stats SEMI JOIN agent_allowlist USING (agent)
