-- Failed logins per server, login and client address with first and last time and reasons.
WITH l AS (
  SELECT server_name, log_date,
         regexp_extract(trim(text), 'Login failed for user ''([^'']*)''', 1) AS login_name,
         nullif(regexp_extract(trim(text), 'Reason:\s*(.*?)\.?\s*(\[CLIENT|$)', 1), '') AS reason,
         nullif(regexp_extract(trim(text), '\[CLIENT:\s*([^\]]*)\]', 1), '') AS client_address
  FROM error_log_lines WHERE regexp_matches(trim(text), '^Login failed for user ''[^'']*''\.'))
SELECT server_name, login_name, client_address, count(*) AS failures, min(log_date) AS first_seen,
       max(log_date) AS last_seen, array_to_string(list_sort(list_distinct(list(reason))), '; ') AS reasons
FROM l GROUP BY ALL
