WITH used AS ($usable_rows), registered AS (SELECT DISTINCT agent, true AS is_registered FROM ($registered_agents))
SELECT agent,
    CASE WHEN is_registered IS NULL THEN 'unregistered' WHEN count(date_local) = 0 THEN 'never_seen'
        WHEN max(date_local) < (SELECT max(date_local) - 14 FROM used) THEN 'dormant' ELSE 'active' END AS status,
    min(date_local) AS first_date, max(date_local) AS last_date,
    count(DISTINCT date_local) AS n_days, count(DISTINCT queue) AS n_queues
FROM used FULL JOIN registered USING (agent) GROUP BY agent, is_registered
