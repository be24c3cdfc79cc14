WITH fates AS (
    SELECT
        batch_id,
        CASE
            WHEN NOT is_valid THEN 'quarantined'
            WHEN msg_offset IN (SELECT msg_offset FROM valid_topic WHERE is_late) THEN 'late'
            WHEN msg_offset IN (SELECT msg_offset FROM on_time_clean_topic) THEN 'clean'
            ELSE 'duplicate'
        END AS fate
    FROM topic
)
SELECT
    batch_id,
    count(*) AS received,
    count(*) FILTER (fate = 'quarantined') AS quarantined,
    count(*) FILTER (fate = 'late') AS late_dropped,
    count(*) FILTER (fate = 'duplicate') AS duplicates_dropped,
    count(*) FILTER (fate = 'clean') AS clean_written
FROM fates
GROUP BY batch_id
