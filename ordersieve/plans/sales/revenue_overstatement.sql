WITH ranked AS (
    SELECT
        *,
        is_valid AND row_number() OVER (PARTITION BY event_id, is_valid ORDER BY msg_offset) = 1
            AS is_clean
    FROM archive
),
sums AS (
    SELECT
        product_category,
        sum(amount) AS raw_sales,
        sum(amount) FILTER (NOT is_valid) AS invalid_sales,
        sum(amount) FILTER (is_valid AND NOT is_clean) AS duplicate_sales,
        sum(amount) FILTER (is_clean) AS clean_sales,
        sum(amount) FILTER (is_clean AND payment_status = 'FAILED') AS failed_sales
    FROM ranked
    GROUP BY ALL
)
SELECT product_category, coalesce(round(COLUMNS('_sales$'), 2), 0)::DOUBLE FROM sums
