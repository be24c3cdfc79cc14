SELECT
    'category_sales' AS output_name,
    product_category AS group_key,
    round(sum(amount), 2)::DOUBLE AS figure
FROM clean_archive GROUP BY ALL
UNION ALL
SELECT 'city_sales', shipping_city, round(sum(amount), 2)::DOUBLE FROM clean_archive GROUP BY ALL
UNION ALL
SELECT 'failed_payments', payment_method, count(*)
FROM clean_archive WHERE payment_status = 'FAILED' GROUP BY ALL
