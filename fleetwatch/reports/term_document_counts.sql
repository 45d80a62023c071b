-- Documents per language and term (maximal runs of letters or digits, lower-cased).
WITH t AS (SELECT DISTINCT doc_id, lang, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS term FROM documents)
SELECT lang, term, count(*) AS doc_count FROM t GROUP BY ALL
