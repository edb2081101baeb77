SELECT * FROM {{valid_activities}}
