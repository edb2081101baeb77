SELECT * FROM stored_activities
