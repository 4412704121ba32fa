WITH ranges AS (
    SELECT DISTINCT queue, TIMESTAMP '2025-08-01 05:00:00' AS start_utc, TIMESTAMP '2025-09-01 20:00:00' AS end_utc
    FROM queues
)
SELECT * EXCLUDE (has_agent) FROM ($batch_of_ranges) WHERE has_agent
