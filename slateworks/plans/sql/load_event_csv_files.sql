SELECT * EXCLUDE (file_name, line_no) FROM $staged_events
