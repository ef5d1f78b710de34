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
postings AS (SELECT DISTINCT term, title FROM tokens),
nodes AS (SELECT DISTINCT title FROM pages),
df AS (SELECT term, count(*) AS df FROM postings GROUP BY term)
SELECT
    (SELECT count(*) FROM tokens) AS tokens,
    (SELECT count(*) FROM postings) AS postings,
    (SELECT count(*) FROM df) AS terms,
    (SELECT count(*) FROM nodes WHERE title NOT IN (SELECT title FROM postings)) AS empty_pages,
    (SELECT term FROM df ORDER BY df DESC, term LIMIT 1) AS hot_term,
    coalesce((SELECT max(df) FROM df), 0) AS hot_pages
