WITH cutoffs AS (
    SELECT
        batch_id,
        max(max(event_time) FILTER (is_valid AND event_time <= arrived_at + INTERVAL 1 HOUR)) OVER (
            ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
        ) - INTERVAL 2 MINUTE AS cutoff_time
    FROM archive
    GROUP BY batch_id
),
routed AS (
    SELECT DISTINCT ON (msg_offset)
        *,
        CASE
            WHEN NOT is_valid THEN 'quarantine'
            WHEN event_time <= cutoff_time THEN 'late'
            ELSE 'clean'
        END AS destination
    FROM archive JOIN cutoffs USING (batch_id)
)
SELECT msg_offset, batch_id, fields.*, destination
FROM routed
QUALIFY destination <> 'clean'
    OR row_number() OVER (PARTITION BY destination, event_id ORDER BY batch_id, msg_offset) = 1
