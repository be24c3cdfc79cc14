SELECT
    monitor,
    count(*) FILTER (readable) AS readable_count,
    count(*) FILTER (NOT readable) AS unreadable_count,
    count(*) FILTER (readable AND NOT seen) AS missed_count,
    coalesce(sum(raw_record_count) FILTER (NOT seen), 0)::BIGINT AS missed_records,
    coalesce(sum(bad_record_count) FILTER (NOT seen), 0)::BIGINT AS missed_bad_records
FROM snapshots JOIN snapshot_counters USING (snapshot_id)
GROUP BY monitor
