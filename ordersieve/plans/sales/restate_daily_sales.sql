SELECT
    event_time::DATE AS event_date,
    product_category,
    count(*) AS orders_count,
    round(sum(amount), 2)::DOUBLE AS total_sales,
    count(*) FILTER (origin = 'topic') AS added_orders
FROM merged_orders
GROUP BY ALL
