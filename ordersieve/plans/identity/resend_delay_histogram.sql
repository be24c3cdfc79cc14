WITH copies AS (
    SELECT greatest(epoch_us(arrived_at) - first(epoch_us(arrived_at)) OVER sent, 0) / 1e6 AS delay
    FROM (SELECT DISTINCT msg_offset, event_id, arrived_at FROM order_events)
    WHERE event_id IS NOT NULL
    WINDOW sent AS (PARTITION BY event_id ORDER BY msg_offset)
    QUALIFY row_number() OVER sent > 1
),
buckets AS (
    SELECT from_seconds, lead(from_seconds) OVER (ORDER BY from_seconds) AS to_seconds
    FROM (SELECT unnest([0, 1, 10, 120, 600, 3600, 86400]) AS from_seconds)
)
SELECT
    from_seconds,
    count(delay) FILTER (to_seconds IS NULL OR delay < to_seconds) AS copies,
    count(delay) AS copies_at_or_beyond
FROM buckets LEFT JOIN copies ON delay >= from_seconds
GROUP BY from_seconds
