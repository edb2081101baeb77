SELECT response_id, field_name, account_id, problem FROM {{field_problems}} WHERE endpoint = 'athlete'
