WITH clock AS (
    SELECT quantile_disc(last_scrape, 0.5) AS now
    FROM (SELECT max(scraped_at) AS last_scrape FROM gauge_samples GROUP BY monitor)
),
monitors AS (
    SELECT
        monitor,
        now AT TIME ZONE 'UTC' AS as_of,
        (max(scraped_at) FILTER (isfinite(reading) AND scraped_at <= now + INTERVAL 1 MINUTE))
            AT TIME ZONE 'UTC' AS last_scrape_at
    FROM gauge_samples, clock
    GROUP BY monitor, now
),
recent AS (
    SELECT
        *,
        reading IS DISTINCT FROM lag(reading) OVER gauge AS changed,
        max(reading) FILTER (metric = 'raw_record_count') OVER scrape AS records
    FROM usable_samples JOIN counter_names USING (metric) JOIN monitors USING (monitor)
    WHERE scraped_at > as_of - INTERVAL 5 MINUTE AND scraped_at <= as_of + INTERVAL 1 MINUTE
    WINDOW
        gauge AS (PARTITION BY monitor, metric ORDER BY scraped_at),
        scrape AS (PARTITION BY monitor, scraped_at)
),
limits (place, name, metric, warning, critical) AS (
    VALUES
        (1, 'bad_data_pct', 'bad_record_count', 5, 15),
        (2, 'invalid_amount_pct', 'invalid_total_amount_count', 5, 15),
        (3, 'invalid_quantity_pct', 'invalid_quantity_count', 5, 15),
        (4, 'invalid_status_pct', 'invalid_payment_status_count', 40, 60),
        (5, 'duplicate_pct', 'duplicate_events_count', 25, 50),
        (6, 'late_pct', 'late_event_count', 25, 50)
),
shares AS (
    SELECT monitor, metric, 100 * sum(reading) / sum(records) AS pct
    FROM recent
    WHERE records > 0
    GROUP BY ALL
),
findings AS (
    SELECT
        monitor,
        map(list(name), list(pct)) AS pcts,
        string_agg(name, ',' ORDER BY place) FILTER (pct > critical) AS over_critical,
        string_agg(name, ',' ORDER BY place) FILTER (pct > warning) AS over_warning
    FROM shares JOIN limits USING (metric)
    GROUP BY monitor
),
changes AS (SELECT monitor, max(scraped_at) AS changed_at FROM recent WHERE changed GROUP BY ALL)
SELECT
    monitor,
    CASE
        WHEN (last_scrape_at >= as_of - INTERVAL 1 MINUTE) IS NOT TRUE THEN 'DOWN'
        WHEN changed_at <= last_scrape_at - INTERVAL 1 MINUTE THEN 'STALLED'
        WHEN over_critical IS NOT NULL THEN 'CRITICAL'
        WHEN over_warning IS NOT NULL THEN 'WARNING'
        ELSE 'HEALTHY'
    END AS status,
    CASE status
        WHEN 'DOWN' THEN 'no_successful_scrape'
        WHEN 'STALLED' THEN 'gauges_frozen'
        ELSE coalesce(over_critical, over_warning)
    END AS reason,
    as_of,
    last_scrape_at,
    pcts['bad_data_pct'] AS bad_data_pct,
    pcts['invalid_amount_pct'] AS invalid_amount_pct,
    pcts['invalid_quantity_pct'] AS invalid_quantity_pct,
    pcts['invalid_status_pct'] AS invalid_status_pct,
    pcts['duplicate_pct'] AS duplicate_pct,
    pcts['late_pct'] AS late_pct
FROM monitors LEFT JOIN findings USING (monitor) LEFT JOIN changes USING (monitor)
