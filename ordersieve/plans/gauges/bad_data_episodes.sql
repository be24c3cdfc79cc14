WITH minutes AS (
    SELECT
        monitor,
        date_trunc('minute', scraped_at) AS minute_start,
        100 * sum(bad.reading) / sum(total.reading) AS pct
    FROM usable_samples AS bad JOIN usable_samples AS total USING (monitor, scraped_at)
    WHERE bad.metric = 'bad_record_count'
        AND total.metric = 'raw_record_count'
        AND total.reading > 0
    GROUP BY ALL
),
episodes AS (
    SELECT
        *,
        minute_start - to_minutes(row_number() OVER (PARTITION BY monitor ORDER BY minute_start))
            AS episode
    FROM minutes
    WHERE pct > 5
)
SELECT
    monitor,
    min(minute_start) AS episode_start,
    max(minute_start) + INTERVAL 1 MINUTE AS episode_end,
    count(*) AS minute_count,
    max(pct) AS peak_pct
FROM episodes
GROUP BY monitor, episode
