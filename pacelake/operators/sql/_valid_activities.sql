SELECT * FROM {{flat_records}} ANTI JOIN {{field_problems}} USING (response_id, record_index)
