SELECT agent, count(*) AS n_rows, nullif(nullif(nullif(agent, ''), 'NULL'), 'null') AS cleaned
FROM interval_stats GROUP BY agent
