WITH failures AS (
    SELECT
        customer_id,
        event_time,
        event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS pause
    FROM clean_topic
    WHERE payment_status = 'FAILED'
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 5 MINUTE) OVER (
            PARTITION BY customer_id ORDER BY event_time
        ) AS burst
    FROM failures
)
SELECT
    customer_id,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    count(*) AS failed_count
FROM numbered
GROUP BY customer_id, burst
HAVING count(*) >= 3
