WITH pauses AS (
    SELECT
        monitor,
        scraped_at AS gap_start,
        lead(scraped_at) OVER (PARTITION BY monitor ORDER BY scraped_at) AS gap_end
    FROM (SELECT DISTINCT monitor, scraped_at FROM usable_samples)
)
SELECT
    *,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    round(gap_seconds / 5)::BIGINT - 1 AS missed_scrapes
FROM pauses
WHERE gap_seconds > 7.5
