SELECT msg_offset, batch_id, text AS value
FROM message_texts
WHERE batch_id > (SELECT min(batch_id) FROM order_messages)
