SELECT request_id, field_name, problem FROM request_errors
