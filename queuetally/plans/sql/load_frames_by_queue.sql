WITH sound AS MATERIALIZED (
    SELECT response_id, pos, hour_local, agent, decoded.queue, frames.queue AS asked
    FROM ($decode_frames) AS decoded JOIN frames USING (response_id)
    WHERE reject_reason IS NULL AND frames.queue IN (SELECT queue FROM queues)
),
breaks AS (
    SELECT queue AS asked, response_id AS broken_id, greatest(
        (SELECT max(hour_local) FROM agent_hourly_kpi WHERE queue = broken.queue),
        (SELECT max(hour_local) FROM sound WHERE sound.asked = broken.queue AND sound.response_id < broken.response_id)
    ) AS gap_after
    FROM ($frame_status) AS broken WHERE status = 'error'
),
gaps AS (
    SELECT asked, min(broken_id) AS held_by, min(gap_after) AS gap_after FROM breaks
    WHERE gap_after IS NOT NULL AND NOT EXISTS (
        FROM sound WHERE sound.asked = breaks.asked AND response_id > broken_id AND hour_local = gap_after
    )
    GROUP BY asked
),
flagged AS (SELECT *, coalesce(hour_local > gap_after, false) AS is_held FROM sound LEFT JOIN gaps USING (asked)),
appended_rows AS (
    FROM flagged ANTI JOIN agent_hourly_kpi USING (hour_local, agent, queue) WHERE NOT is_held
    QUALIFY row_number() OVER (PARTITION BY hour_local, agent, queue ORDER BY response_id, pos) = 1
),
counted AS (
    SELECT queue, total, rejected, held_by,
        (SELECT count(*) FROM appended_rows WHERE appended_rows.asked = audit.queue) AS inserted,
        (SELECT count(*) FROM flagged WHERE flagged.asked = audit.queue AND is_held) AS held
    FROM ($frame_load_audit) AS audit LEFT JOIN gaps ON gaps.asked = audit.queue
)
SELECT queue, CASE WHEN held_by IS NOT NULL THEN 'error' WHEN total = 0 THEN 'empty' ELSE 'ok' END AS status,
    total, inserted, total - inserted - rejected - held AS duplicates, rejected, held, held_by
FROM counted
