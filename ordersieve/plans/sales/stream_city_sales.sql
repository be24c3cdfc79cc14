SELECT shipping_city, round(sum(amount), 2)::DOUBLE AS city_sales FROM clean_topic GROUP BY ALL
