SELECT product_category, round(sum(amount), 2)::DOUBLE AS total_sales FROM clean_topic GROUP BY ALL
