SELECT
    'category_sales' AS output_name,
    product_category AS group_key,
    round(sum(amount), 2)::DOUBLE AS figure
FROM clean_topic GROUP BY ALL
UNION ALL
SELECT 'city_sales', shipping_city, round(sum(amount), 2)::DOUBLE FROM clean_topic GROUP BY ALL
UNION ALL
SELECT 'failed_payments', payment_method, count(*)
FROM clean_topic WHERE payment_status = 'FAILED' GROUP BY ALL
UNION ALL
SELECT 'orders_per_minute', strftime(window_start, '%Y-%m-%d %H:%M:%S'), orders_count
FROM closed_minutes
UNION ALL
SELECT 'clean_table', 'all', count(*) FROM on_time_clean_topic
UNION ALL
SELECT 'quarantine_table', 'all', count(*) FROM topic WHERE NOT is_valid
