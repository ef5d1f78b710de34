WITH pages AS (
    SELECT line_id, dump_file, line_no, fetched_at, value,
        regexp_extract(value, '(?s)<title>(.*?)</title>', 1) AS title,
        regexp_extract(value, '(?s)<text(?:\s[^>]*)?>(.*?)</text>', 1) AS text,
        regexp_extract(value, '(?s)<title>.*?</title>(.*)', 1) AS tail
    FROM dump_lines
    WHERE regexp_extract(value, '(?s)<title>(.*?)</title>', 1) <> ''
),
tokens AS (
    SELECT line_id, title, unnest(ts) AS term, generate_subscripts(ts, 1) AS ordinal
    FROM (SELECT line_id, title, regexp_extract_all(text, '[a-zA-Z]+') AS ts FROM pages)
),
postings AS (SELECT DISTINCT term, title FROM tokens)
SELECT term, list(title ORDER BY title) AS titles, count(*) AS pages FROM postings GROUP BY term
