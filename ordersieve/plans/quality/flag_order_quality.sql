SELECT
    msg_offset,
    event_id,
    event_time,
    missing_field::INTEGER AS is_bad_record,
    bad_total_amount::INTEGER AS is_invalid_total_amount,
    bad_quantity::INTEGER AS is_invalid_quantity,
    bad_status::INTEGER AS is_invalid_payment_status,
    delayed::INTEGER AS is_late_event
FROM archive
