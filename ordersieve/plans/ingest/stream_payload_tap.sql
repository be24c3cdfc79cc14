SELECT text AS value FROM message_texts
