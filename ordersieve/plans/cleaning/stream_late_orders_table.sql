SELECT msg_offset, batch_id, fields.*, cutoff_time FROM valid_topic WHERE is_late
