SELECT msg_offset, fields.* FROM archive WHERE is_valid
