WITH triggered AS (SELECT queue FROM ($first_agent_sightings) WHERE triggers_backfill)
SELECT * REPLACE (if(backfilled, TIMESTAMP '2025-08-01 05:00:00', start_utc) AS start_utc)
FROM (SELECT *, queue IN (FROM triggered) AS backfilled FROM ($probe_ranges))
