-- Usable rows with zero in place of null counters.
SELECT coalesce(COLUMNS('^[nt]_.*'), 0) AS '\0', COLUMNS(lambda name: NOT regexp_matches(name, '^[nt]_'))
FROM ($usable_rows)
