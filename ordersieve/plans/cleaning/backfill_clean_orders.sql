SELECT fields.*, event_time::DATE AS event_date FROM clean_archive
