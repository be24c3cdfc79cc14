SELECT
    date_trunc('minute', event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    product_category,
    round(sum(amount), 2)::DOUBLE AS total_sales
FROM archive
WHERE event_time IS NOT NULL
GROUP BY window_start, product_category
