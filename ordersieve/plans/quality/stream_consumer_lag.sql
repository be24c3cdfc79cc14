SELECT
    batch_id,
    processed_at,
    count(*) AS raw_record_count,
    count(*) FILTER (event_time < processed_at - INTERVAL 120 SECOND) AS late_event_count,
    count(*) FILTER (delayed) AS late_on_arrival_count,
    late_event_count - late_on_arrival_count AS late_by_lag_count,
    (epoch_us(processed_at) - epoch_us(min(arrived_at))) / 1e6 AS max_lag_seconds
FROM (SELECT *, max(arrived_at) OVER (ORDER BY batch_id) AS processed_at FROM topic)
GROUP BY batch_id, processed_at
