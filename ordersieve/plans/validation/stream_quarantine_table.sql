SELECT fields.*, TRUE AS is_bad_record FROM topic WHERE NOT is_valid
