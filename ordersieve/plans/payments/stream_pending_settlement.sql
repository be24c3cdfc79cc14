WITH pending AS (
    SELECT order_id, min(event_time) AS pending_time
    FROM topic
    WHERE payment_status = 'PENDING' AND order_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY order_id
)
SELECT
    pending.order_id,
    pending_time,
    coalesce(payment_status, 'UNSETTLED') AS outcome,
    event_time AS settled_time,
    event_id AS settled_event_id
FROM pending
LEFT JOIN topic
    ON topic.order_id = pending.order_id
    AND payment_status IN ('SUCCESS', 'FAILED')
    AND event_time BETWEEN pending_time AND pending_time + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY pending.order_id ORDER BY event_time, msg_offset) = 1
