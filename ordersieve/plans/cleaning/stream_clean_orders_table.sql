SELECT fields.* FROM on_time_clean_topic
