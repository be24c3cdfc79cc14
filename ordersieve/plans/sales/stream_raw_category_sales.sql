SELECT product_category, round(sum(amount), 2)::DOUBLE AS total_sales FROM topic GROUP BY ALL
