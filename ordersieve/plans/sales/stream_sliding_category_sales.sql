SELECT
    date_trunc('minute', event_time) - to_minutes(minutes_back) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    product_category,
    count(*) AS orders_count,
    round(sum(amount), 2)::DOUBLE AS total_sales
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM clean_topic)
GROUP BY window_start, product_category
