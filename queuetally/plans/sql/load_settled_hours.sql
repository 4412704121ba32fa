WITH batch AS (FROM ($probe_batch) SEMI JOIN agent_allowlist USING (agent) WHERE hour_local <= '2025-09-01 13:00:00')
FROM ($appended_batch)
