WITH ticks AS (
    SELECT
        monitor,
        unnest(generate_series(min(tick_time), max(tick_time), INTERVAL 5 SECOND)) AS tick_time
    FROM snapshots
    GROUP BY monitor
),
shown AS (
    SELECT * FROM snapshots JOIN snapshot_counters USING (snapshot_id) WHERE seen AND readable
)
SELECT ticks.monitor, ticks.tick_time, snapshot_id, coalesce(COLUMNS('_count$'), 0)
FROM ticks
ASOF LEFT JOIN shown ON ticks.monitor = shown.monitor AND ticks.tick_time >= shown.tick_time
