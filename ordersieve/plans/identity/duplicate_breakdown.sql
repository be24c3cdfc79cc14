WITH messages AS (
    SELECT *, min(batch_id) OVER (PARTITION BY event_id) AS first_batch_id
    FROM (SELECT DISTINCT msg_offset, batch_id, event_id FROM order_events)
)
SELECT
    batch_id,
    count(*) AS message_count,
    count(*) - count(DISTINCT event_id) AS reported_duplicates,
    count(*) - count(event_id) AS null_ids,
    count(event_id) - count(DISTINCT event_id) AS same_batch_copies,
    count(DISTINCT event_id) FILTER (first_batch_id < batch_id) AS missed_copies,
    count(DISTINCT event_id) FILTER (first_batch_id = batch_id) AS new_events
FROM messages
GROUP BY batch_id
