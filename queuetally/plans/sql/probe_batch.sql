WITH ranges AS ($probe_ranges)
SELECT * EXCLUDE (has_agent) FROM ($batch_of_ranges) WHERE has_agent
