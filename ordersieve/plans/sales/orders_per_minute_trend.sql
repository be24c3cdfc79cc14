WITH minutes AS (
    SELECT date_trunc('minute', event_time) AS window_start, count(*) AS orders_count
    FROM clean_archive
    GROUP BY ALL
)
SELECT
    window_start,
    orders_count,
    (sum(orders_count) OVER last_minute - orders_count)::BIGINT AS previous_count,
    (sum(orders_count) OVER last_quarter_hour - orders_count) / 15 AS baseline
FROM minutes
WINDOW
    last_minute AS (ORDER BY window_start RANGE INTERVAL 1 MINUTE PRECEDING),
    last_quarter_hour AS (ORDER BY window_start RANGE INTERVAL 15 MINUTE PRECEDING)
