SELECT
    arrived_at::DATE AS arrival_date,
    reasons,
    count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS share_pct,
    min(msg_offset) AS first_offset
FROM archive
GROUP BY arrival_date, reasons
QUALIFY reasons <> ''
