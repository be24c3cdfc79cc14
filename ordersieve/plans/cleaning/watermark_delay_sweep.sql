WITH delays AS (SELECT unnest([0, 30, 60, 120, 600, 3600, 86400]) AS delay_seconds),
events AS (
    SELECT
        delay_seconds,
        count(*) AS messages,
        count(*) FILTER (event_time <= mark - to_seconds(delay_seconds)) AS late
    FROM delays, valid_topic
    GROUP BY delay_seconds, event_id
)
SELECT
    delay_seconds,
    coalesce(sum(messages), 0)::BIGINT AS valid_messages,
    coalesce(sum(late), 0)::BIGINT AS late_messages,
    count(*) FILTER (late = messages) AS lost_events
FROM delays LEFT JOIN events USING (delay_seconds)
GROUP BY delay_seconds
