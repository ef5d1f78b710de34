WITH pages AS (
    SELECT line_id, dump_file, line_no, fetched_at, value,
        regexp_extract(value, '(?s)<title>(.*?)</title>', 1) AS title,
        regexp_extract(value, '(?s)<text(?:\s[^>]*)?>(.*?)</text>', 1) AS text,
        regexp_extract(value, '(?s)<title>.*?</title>(.*)', 1) AS tail
    FROM dump_lines
    WHERE regexp_extract(value, '(?s)<title>(.*?)</title>', 1) <> ''
)
SELECT line_id, title, text, tail FROM pages
