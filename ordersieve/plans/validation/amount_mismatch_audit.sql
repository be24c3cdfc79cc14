SELECT
    event_id,
    order_id,
    quantity,
    unit_price,
    total_amount,
    CASE WHEN isfinite(unit_price) THEN quantity * unit_price END AS expected_amount,
    CASE
        WHEN NOT (isfinite(unit_price) AND isfinite(total_amount)) THEN 'not_finite'
        WHEN abs(total_amount - quantity * unit_price) > 0.005 THEN 'mismatch'
    END AS problem
FROM clean_archive
WHERE problem IS NOT NULL
