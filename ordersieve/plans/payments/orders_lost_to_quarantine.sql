SELECT
    order_id,
    count(DISTINCT msg_offset) AS message_count,
    min(arrived_at) AS first_arrived_at,
    last(payment_status ORDER BY msg_offset) AS last_status,
    last(total_amount ORDER BY msg_offset) AS last_amount,
    bool_and(payment_status IS NOT DISTINCT FROM 'PENDING') AS only_pending
FROM archive
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING NOT bool_or(is_valid)
