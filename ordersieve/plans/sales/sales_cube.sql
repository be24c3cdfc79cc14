SELECT
    event_time::DATE AS event_date,
    product_category,
    shipping_city,
    count(*) AS orders_count,
    sum(quantity)::BIGINT AS units,
    coalesce(round(sum(amount), 2), 0)::DOUBLE AS total_sales,
    coalesce(round(sum(amount) FILTER (payment_status = 'SUCCESS'), 2), 0)::DOUBLE AS paid_sales
FROM clean_archive
GROUP BY CUBE (event_date, product_category, shipping_city)
HAVING count(*) > 0
