SELECT response_id, record_index, field_name, problem FROM {{field_problems}} WHERE endpoint = 'activities'
