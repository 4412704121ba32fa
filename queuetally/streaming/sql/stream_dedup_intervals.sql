SELECT * EXCLUDE (arrived_at_utc), min(arrived_at_utc) AS arrived_at_utc FROM interval_stats GROUP BY ALL
