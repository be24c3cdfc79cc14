WITH entries AS (
    SELECT
        arrived_at,
        entry.key AS field_name,
        CASE
            WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type)
        END AS json_type
    FROM message_objects, json_each(doc) AS entry
    UNION ALL
    SELECT arrived_at, NULL, 'unreadable' FROM message_objects WHERE doc IS NULL
),
declared AS (
    SELECT unnest(['quantity', 'unit_price', 'total_amount']) AS field_name, 'number' AS wanted
    UNION ALL
    SELECT
        unnest([
            'event_id', 'event_type', 'order_id', 'customer_id', 'product_id', 'product_category',
            'payment_method', 'payment_status', 'shipping_city', 'shipping_state', 'event_timestamp'
        ]),
        'string'
)
SELECT
    field_name,
    json_type,
    CASE
        WHEN field_name IS NULL THEN 'unreadable'
        WHEN wanted IS NULL THEN 'unknown_key'
        WHEN json_type IN ('null', wanted) THEN 'expected'
        ELSE 'wrong_type'
    END AS verdict,
    count(*) AS message_count,
    min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen
FROM entries LEFT JOIN declared USING (field_name)
GROUP BY ALL
