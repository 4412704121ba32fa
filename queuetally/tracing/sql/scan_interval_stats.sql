SELECT * FROM interval_stats
