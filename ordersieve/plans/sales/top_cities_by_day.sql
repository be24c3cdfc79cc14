WITH cities AS (
    SELECT
        event_time::DATE AS event_date,
        shipping_city,
        count(*) AS orders_count,
        round(sum(amount), 2)::DOUBLE AS city_sales
    FROM clean_archive
    GROUP BY ALL
)
SELECT
    event_date,
    row_number() OVER (
        PARTITION BY event_date ORDER BY city_sales DESC NULLS LAST, shipping_city
    )::INTEGER AS city_rank,
    shipping_city,
    orders_count,
    city_sales
FROM cities
QUALIFY city_rank <= 10
