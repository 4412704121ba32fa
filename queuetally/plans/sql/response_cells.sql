-- One row per cell of a readable response, for the first field with each label.
WITH fields AS (
    SELECT response_id, list_min(lengths) AS n_rows, unnest(labels) AS label, unnest(arrays) AS cells,
        generate_subscripts(labels, 1) AS place
    FROM ($parsed_responses) WHERE error_reason IS NULL
),
bound AS (FROM fields QUALIFY place = min(place) OVER (PARTITION BY response_id, label))
SELECT response_id, label, unnest(range(n_rows)) AS pos, unnest((cells ->> '$[*]')[:n_rows]) AS cell
FROM bound WHERE n_rows > 0
