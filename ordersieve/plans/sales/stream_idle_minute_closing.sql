WITH pauses AS (
    SELECT
        batch_id,
        max(max(event_time) FILTER (is_valid)) OVER (ORDER BY batch_id) - INTERVAL 2 MINUTE AS reached
    FROM topic
    GROUP BY batch_id
),
kept AS (
    SELECT date_trunc('minute', event_time) AS window_start
    FROM topic
    JOIN (SELECT batch_id, lag(reached) OVER (ORDER BY batch_id) AS cutoff FROM pauses) USING (batch_id)
    WHERE is_valid AND (event_time <= cutoff) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id, msg_offset) = 1
),
minutes AS (
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS orders_count
    FROM kept
    GROUP BY window_start
)
SELECT window_start, window_end, orders_count, min(batch_id) AS closed_after_batch_id
FROM minutes JOIN pauses ON window_end <= reached
GROUP BY ALL
