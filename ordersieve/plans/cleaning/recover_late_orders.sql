SELECT fields.*
FROM valid_topic
WHERE event_id NOT IN (SELECT event_id FROM on_time_clean_topic)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id, msg_offset) = 1
