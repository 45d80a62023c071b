-- Log lines containing 'login failed', ignoring case.
SELECT server_name, log_date, process_info, text, log_file FROM error_log_lines WHERE lower(text) LIKE '%login failed%'
