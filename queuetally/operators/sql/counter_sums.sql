-- The aggregates of the 20 sums.
sum(COLUMNS('^[nt]_.*'))::BIGINT AS '\0', sum(t_on_acd + t_on_other_acd)::BIGINT AS t_on_any_acd
