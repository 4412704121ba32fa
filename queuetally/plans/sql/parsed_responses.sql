WITH valid AS (SELECT *, if(json_valid(payload), payload, NULL)::JSON -> '$.results.A.frames' AS all_frames
    FROM frames),
parts AS (
    SELECT response_id, queue, payload IS NULL AS no_payload, all_frames,
        all_frames ->> '$[0].schema.fields[*].name' AS labels,
        all_frames -> '$[0].data.values[*]' AS arrays
    FROM valid
)
SELECT response_id, queue, labels, arrays, json_array_length(all_frames)::BIGINT AS n_frames,
    [json_array_length(cells)::BIGINT FOR cells IN arrays] AS lengths,
    CASE WHEN no_payload THEN 'no_payload'
        WHEN json_type(all_frames, '$[0]') IS DISTINCT FROM 'OBJECT' THEN 'no_frame'
        WHEN NOT list_contains(labels, 'time') THEN 'no_time'
        WHEN [json_type(cells) FOR cells IN arrays] != ['ARRAY' FOR label IN labels] THEN 'bad_shape'
    END AS error_reason
FROM parts
