-- Log lines naming the cluster node that runs the server.
SELECT server_name, log_date,
       CASE WHEN regexp_matches(text, 'server is [^'']*''([^'']*)''') THEN regexp_extract(text, 'server is [^'']*''([^'']*)''', 1) END AS node_name,
       text
FROM error_log_lines WHERE text LIKE '%NETBIOS%'
