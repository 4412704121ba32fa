WITH batch AS ($probe_batch)
FROM ($appended_batch)
