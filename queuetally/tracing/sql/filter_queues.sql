SELECT * FROM interval_stats SEMI JOIN queues USING (queue)
