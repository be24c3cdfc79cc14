SELECT * FROM closed_minutes
