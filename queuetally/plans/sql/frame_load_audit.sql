WITH decoded AS (SELECT response_id, count(reject_reason) AS n_rejected FROM ($decode_frames) GROUP BY ALL),
appended AS (SELECT response_id, count(*) AS n_inserted FROM ($response_inserts) GROUP BY ALL),
responses AS (FROM ($frame_status) LEFT JOIN decoded USING (response_id) LEFT JOIN appended USING (response_id))
SELECT queue, count(response_id) AS n_responses, count(error_reason) AS n_errors,
    count(*) FILTER (status = 'empty') AS n_empty,
    coalesce(sum(n_rows), 0)::BIGINT AS total,
    coalesce(sum(n_inserted), 0)::BIGINT AS inserted,
    total - inserted - coalesce(sum(n_rejected), 0)::BIGINT AS duplicates,
    coalesce(sum(n_rejected), 0)::BIGINT AS rejected
FROM queues LEFT JOIN responses USING (queue) GROUP BY queue
