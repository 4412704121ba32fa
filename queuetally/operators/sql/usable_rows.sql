SELECT * FROM ($source_rows) WHERE is_summary AND has_agent AND has_queue AND interval_start_utc IS NOT NULL
