SELECT msg_offset, event_id, reasons, text AS payload
FROM topic JOIN message_texts USING (msg_offset)
WHERE NOT is_valid
