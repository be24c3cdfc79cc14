-- After each kept message comes the first one from a delivery that has forgotten it.
WITH RECURSIVE kept AS (
    SELECT msg_offset, event_id, event_time FROM on_time_clean_topic
    UNION ALL
    SELECT later.msg_offset, event_id, later.event_time
    FROM kept JOIN valid_topic AS later USING (event_id)
    WHERE NOT later.is_late AND later.cutoff_time >= kept.event_time + INTERVAL 2 MINUTE
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id, later.msg_offset) = 1
)
SELECT msg_offset, batch_id, event_id, order_id, total_amount, event_time
FROM valid_topic
WHERE msg_offset IN (SELECT msg_offset FROM kept)
