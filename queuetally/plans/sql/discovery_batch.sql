WITH ranges AS ($discovery_ranges)
SELECT * EXCLUDE (has_agent) FROM ($batch_of_ranges) WHERE has_agent
