WITH quarantined AS (
    SELECT DISTINCT
        msg_offset,
        event_id,
        reasons = 'bad_status' AND payment_status = 'PENDING' AS valid_now
    FROM archive
    WHERE NOT is_valid
)
SELECT
    msg_offset,
    event_id,
    CASE
        WHEN NOT valid_now THEN 'rejected'
        WHEN event_id NOT IN (SELECT event_id FROM clean_archive)
            AND msg_offset = min(msg_offset) OVER (PARTITION BY event_id, valid_now) THEN 'admitted'
        ELSE 'duplicate'
    END AS outcome
FROM quarantined
