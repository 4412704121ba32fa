SELECT interval_stats.* FROM interval_stats JOIN ($probe_ranges) USING (queue)
WHERE interval_start_utc BETWEEN start_utc AND end_utc
