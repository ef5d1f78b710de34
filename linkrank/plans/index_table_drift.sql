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
index_valid AS (
    SELECT line_id, split_part(value, chr(9), 1) AS term, substr(value, strpos(value, chr(9)) + 1) AS listing
    FROM index_lines
    WHERE strpos(value, chr(9)) > 0 AND split_part(value, chr(9), 1) <> ''
),
index_table AS (
    SELECT term, listing, list_filter(string_split(listing, '##'), lambda x: x <> '') AS titles
    FROM (SELECT term, arg_max(listing, line_id) AS listing FROM index_valid GROUP BY term)
),
stored AS (SELECT DISTINCT term, unnest(titles) AS title FROM index_table)
SELECT coalesce(s.term, p.term) AS term, coalesce(s.title, p.title) AS title,
    CASE WHEN s.term IS NULL THEN 'added' ELSE 'removed' END AS change
FROM stored s FULL OUTER JOIN postings p ON p.term = s.term AND p.title = s.title
WHERE s.term IS NULL OR p.term IS NULL
