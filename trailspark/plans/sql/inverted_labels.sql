SELECT user_id, line_no, transportation_mode, start_date_time, end_date_time FROM acts WHERE end_date_time <= start_date_time
