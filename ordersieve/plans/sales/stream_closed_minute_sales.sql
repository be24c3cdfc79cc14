-- The watermark starts at the epoch, and catches up while the job waits for the next delivery.
WITH plausible AS (
    SELECT * FROM topic WHERE event_time <= arrived_at + INTERVAL 1 HOUR
),
watermarks AS (
    SELECT
        batch_id,
        greatest(
            max(max(event_time)) OVER earlier - INTERVAL 2 MINUTE, TIMESTAMP '1970-01-01'
        ) AS watermark
    FROM plausible
    GROUP BY batch_id
    WINDOW earlier AS (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    date_trunc('minute', event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    product_category,
    round(sum(amount), 2)::DOUBLE AS total_sales
FROM plausible JOIN watermarks USING (batch_id)
WHERE window_end > watermark
    AND window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM plausible)
GROUP BY window_start, product_category
