SELECT
    msg_offset,
    missing_field,
    bad_quantity,
    bad_unit_price,
    bad_total_amount,
    bad_status,
    NOT is_valid AS is_bad_record
FROM archive
