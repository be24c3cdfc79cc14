SELECT msg_offset, fields.* FROM topic
