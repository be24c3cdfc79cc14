SELECT
    date_trunc('hour', event_time) AS hour_start,
    payment_method,
    count(*) AS payments,
    count(*) FILTER (payment_status = 'FAILED') AS failed_count,
    failed_count / payments AS failure_rate,
    coalesce(round(sum(amount) FILTER (payment_status = 'FAILED'), 2), 0)::DOUBLE AS failed_amount
FROM clean_archive
GROUP BY hour_start, payment_method
