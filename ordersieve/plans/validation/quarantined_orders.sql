SELECT msg_offset, fields.*, reasons FROM archive WHERE NOT is_valid
