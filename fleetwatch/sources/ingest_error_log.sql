-- Error-log lines with a date and text, repeats kept, with their day.
SELECT server_name, log_date, process_info, text, log_file, CAST(log_date AS DATE) AS log_day
FROM error_log_lines WHERE log_date IS NOT NULL AND text IS NOT NULL
