SELECT emission.batch_id, product_category, round(sum(amount), 2)::DOUBLE AS total_sales
FROM (SELECT DISTINCT batch_id FROM topic) AS emission
JOIN topic ON topic.batch_id <= emission.batch_id
GROUP BY ALL
