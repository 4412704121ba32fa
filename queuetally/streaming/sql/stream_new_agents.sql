SELECT DISTINCT ON (agent) agent, queue, interval_start_utc, arrived_at_utc
FROM ($usable_rows) JOIN queues USING (queue)
WHERE agent NOT IN ($registered_agents)
ORDER BY agent, arrived_at_utc, queue_ord, interval_start_utc
