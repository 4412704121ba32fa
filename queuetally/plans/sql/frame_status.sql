SELECT response_id, queue,
    CASE WHEN error_reason IS NOT NULL THEN 'error' WHEN list_min(lengths) = 0 THEN 'empty' ELSE 'ok' END AS status,
    error_reason,
    if(error_reason IS NULL, list_min(lengths), NULL) AS n_rows,
    if(error_reason IS NULL, list_max(lengths) - list_min(lengths), NULL) AS n_cut,
    if(error_reason IS NULL, n_frames - 1, NULL) AS n_extra_frames
FROM ($parsed_responses)
