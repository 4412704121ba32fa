WITH weekly AS (
    SELECT week_start, agent, sum(n_out - n_out_acd)::BIGINT AS manual_out_calls,
        (sum(t_out - t_out_acd) // nullif(manual_out_calls, 0))::BIGINT AS avg_manual_out_s,
        cume_dist() OVER (PARTITION BY week_start ORDER BY manual_out_calls) AS covered
    FROM ($usable_rows) WHERE n_out + n_out_acd + t_out + t_out_acd IS NOT NULL GROUP BY week_start, agent
)
SELECT * EXCLUDE (covered),
    min(manual_out_calls) FILTER (covered >= 0.5) OVER (PARTITION BY week_start) AS week_p50,
    min(manual_out_calls) FILTER (covered >= 0.95) OVER (PARTITION BY week_start) AS week_p95
FROM weekly QUALIFY manual_out_calls > 0 AND manual_out_calls >= week_p95
