SELECT hour_local, agent, queue, count(*) AS n_rows, $counter_sums FROM ($source_rows) WHERE is_summary GROUP BY ALL
