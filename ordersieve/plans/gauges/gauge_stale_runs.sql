-- Within a run, a sample's place in its gauge and its place among equal readings rise together.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY monitor, metric ORDER BY scraped_at)
            - row_number() OVER (PARTITION BY monitor, metric, reading ORDER BY scraped_at) AS run
    FROM usable_samples
)
SELECT
    monitor,
    metric,
    min(scraped_at) AS run_start,
    max(scraped_at) AS run_end,
    reading,
    count(*) AS sample_count
FROM numbered
GROUP BY monitor, metric, reading, run
HAVING run_end - run_start >= INTERVAL 60 SECOND
