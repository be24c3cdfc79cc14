SELECT
    order_id,
    msg_offset,
    event_id,
    payment_status,
    total_amount,
    event_time,
    min(event_time) OVER (PARTITION BY order_id) AS first_event_time
FROM topic
WHERE order_id IS NOT NULL
    AND event_time IS NOT NULL
    AND payment_status IN ('PENDING', 'SUCCESS', 'FAILED')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, msg_offset DESC) = 1
