-- Per server, the five newest database-recovery progress lines with percent and minutes left.
WITH l AS (SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY log_date DESC, text) rn
           FROM error_log_lines WHERE lower(text) LIKE '%recovery of database%')
SELECT server_name, log_date,
       CASE WHEN regexp_matches(text, '''[^'']*''') THEN regexp_extract(text, '''([^'']*)''', 1) END AS database_name,
       CASE WHEN regexp_matches(text, '\) is (.*?) complete \(') THEN regexp_extract(text, '\) is (.*?) complete \(', 1) END AS percent_complete,
       CASE WHEN regexp_matches(text, 'approximately ([0-9]+) seconds remain')
            THEN (regexp_extract(text, 'approximately ([0-9]+) seconds remain', 1)::HUGEINT * 2000000 + 60) // 120 / 1000000 END::DECIMAL(18,6) AS minutes_remaining,
       text
FROM l WHERE rn <= 5
