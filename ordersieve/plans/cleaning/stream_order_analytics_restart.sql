SELECT 'clean' AS destination, fields.* FROM on_time_clean_topic
UNION ALL
SELECT 'quarantine', fields.* FROM topic WHERE NOT is_valid
