WITH duties AS (SELECT DISTINCT agent, queue, slot_local FROM ($usable_rows) WHERE t_logged_in > 0),
members AS (SELECT agent, queue, count(*) OVER (PARTITION BY queue) AS size FROM duties GROUP BY agent, queue),
shared AS (
    SELECT a.queue AS queue_a, b.queue AS queue_b, count(*) AS n_shared,
        n_shared / (max(a.size + b.size) - n_shared) AS jaccard
    FROM members a JOIN members b ON a.agent = b.agent AND a.queue < b.queue GROUP BY a.queue, b.queue
),
together AS (
    SELECT a.queue AS queue_a, b.queue AS queue_b, count(*) AS n_slots
    FROM duties a JOIN duties b ON a.agent = b.agent AND a.slot_local = b.slot_local AND a.queue < b.queue GROUP BY ALL
)
SELECT shared.*, coalesce(n_slots, 0) AS n_shared_slots FROM shared LEFT JOIN together USING (queue_a, queue_b)
