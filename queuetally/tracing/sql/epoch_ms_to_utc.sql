SELECT number AS epoch_ms, count(*) AS n_rows, epoch_ms(number) AS time_utc
FROM (
    SELECT if(try_cast(cell AS DOUBLE) % 1 = 0, try_cast(cell AS BIGINT), NULL) AS number
    FROM ($response_cells) WHERE label = 'time'
)
GROUP BY number
