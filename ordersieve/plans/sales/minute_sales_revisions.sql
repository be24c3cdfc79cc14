WITH timed AS (
    SELECT
        date_trunc('minute', event_time) AS window_start,
        product_category,
        batch_id,
        amount,
        min(batch_id) OVER (PARTITION BY window_start, product_category) AS first_batch_id
    FROM archive
    WHERE event_time IS NOT NULL
)
SELECT
    window_start,
    product_category,
    first_batch_id,
    max(batch_id) AS last_batch_id,
    count(DISTINCT batch_id) - 1 AS revisions,
    round(sum(amount) FILTER (batch_id = first_batch_id), 2)::DOUBLE AS first_sales,
    round(sum(amount), 2)::DOUBLE AS final_sales
FROM timed
GROUP BY window_start, product_category, first_batch_id
HAVING revisions > 0
