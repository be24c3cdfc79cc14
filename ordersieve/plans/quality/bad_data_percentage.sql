SELECT
    batch_id,
    count(*) AS raw_record_count,
    count(*) FILTER (missing_field) AS bad_record_count,
    count(*) FILTER (NOT is_valid) AS quarantined_count,
    100 * bad_record_count / raw_record_count AS bad_data_pct,
    100 * quarantined_count / raw_record_count AS quarantined_pct
FROM archive
GROUP BY batch_id
