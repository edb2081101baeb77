SELECT * FROM {{meeting_counts}}
