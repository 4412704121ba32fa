-- "targets" lists the published label of each field, with its column and its kind of value.
WITH targets(label, name, kind) AS (VALUES
    ('time', 'time', 'time'), ('cName', 'agent', 'id'), ('cReportGroup', 'queue', 'id'),
    ('Recibidas', 'received', 'whole'), ('Respondidas', 'answered', 'whole'),
    ('Abandonadas', 'abandoned', 'whole'), ('Abandonadas 5s', 'abandoned_5s', 'whole'),
    ('TMO s tHablado/int ', 'avg_talk_s', 'whole'), ('% Hold', 'hold_pct', 'decimal'),
    ('TME Respondida', 'avg_wait_answered_s', 'whole'), ('TME Abandonada', 'avg_wait_abandoned_s', 'whole'),
    ('Tiempo Disponible H', 'available_h', 'decimal'), ('Tiempo Hablado  H', 'talk_h', 'decimal'),
    ('Tiempo Recarga  H', 'dnd_h', 'decimal'), ('Tiempo ACW  H', 'acw_h', 'decimal'),
    ('Tiempo No Disponible  H', 'unavailable_h', 'decimal'), ('Tiempo Total LoggedIn', 'logged_in_h', 'decimal'),
    ('Hora ACD', 'acd_h', 'decimal'), ('% Disponible', 'available_pct', 'decimal'),
    ('% Hablado', 'talk_pct', 'decimal'), ('% Recarga', 'dnd_pct', 'decimal'),
    ('Int. Salientes manuales', 'manual_out_calls', 'whole'),
    ('Tiempo en int. salientes manuales (H)', 'manual_out_h', 'decimal'),
    ('TMO s Int. Salientes manuales', 'avg_manual_out_s', 'whole')
),
typed AS (
    SELECT response_id, pos, name,
        if(regexp_full_match(cell, $missing_text) OR (kind != 'id' AND cell = 'NaN'), NULL, cell) AS cleaned,
        CASE WHEN kind = 'id' THEN cleaned
            WHEN kind = 'decimal' THEN try_cast(cleaned AS DECIMAL(18, 2))::VARCHAR
            WHEN try_cast(cleaned AS DOUBLE) = floor(try_cast(cleaned AS DOUBLE))
                THEN try_cast(cleaned AS BIGINT)::VARCHAR
        END AS value,
        kind IN ('whole', 'decimal') AND cleaned IS NOT NULL AND value IS NULL AS is_bad
    FROM ($response_cells) JOIN targets USING (label)
),
gathered AS (SELECT response_id, pos, map(list(name), list(value)) AS v, bool_or(is_bad) AS any_bad
    FROM typed GROUP BY ALL)
SELECT response_id, pos, epoch_ms(v['time']::BIGINT) - INTERVAL 5 HOUR AS hour_local,
    v['agent'] AS agent, v['queue'] AS queue,
    v['received']::BIGINT AS received, v['answered']::BIGINT AS answered, v['abandoned']::BIGINT AS abandoned,
    v['abandoned_5s']::BIGINT AS abandoned_5s, v['avg_talk_s']::BIGINT AS avg_talk_s,
    v['hold_pct']::DECIMAL(18, 2) AS hold_pct, v['avg_wait_answered_s']::BIGINT AS avg_wait_answered_s,
    v['avg_wait_abandoned_s']::BIGINT AS avg_wait_abandoned_s, v['available_h']::DECIMAL(18, 2) AS available_h,
    v['talk_h']::DECIMAL(18, 2) AS talk_h, v['dnd_h']::DECIMAL(18, 2) AS dnd_h, v['acw_h']::DECIMAL(18, 2) AS acw_h,
    v['unavailable_h']::DECIMAL(18, 2) AS unavailable_h, v['logged_in_h']::DECIMAL(18, 2) AS logged_in_h,
    v['acd_h']::DECIMAL(18, 2) AS acd_h, v['available_pct']::DECIMAL(18, 2) AS available_pct,
    v['talk_pct']::DECIMAL(18, 2) AS talk_pct, v['dnd_pct']::DECIMAL(18, 2) AS dnd_pct,
    v['manual_out_calls']::BIGINT AS manual_out_calls, v['manual_out_h']::DECIMAL(18, 2) AS manual_out_h,
    v['avg_manual_out_s']::BIGINT AS avg_manual_out_s,
    CASE WHEN hour_local IS NULL OR agent IS NULL OR queue IS NULL THEN 'null_key' WHEN any_bad THEN 'bad_value' END
        AS reject_reason
FROM gathered
