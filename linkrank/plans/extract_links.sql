WITH pages AS (
    SELECT line_id, dump_file, line_no, fetched_at, value,
        regexp_extract(value, '(?s)<title>(.*?)</title>', 1) AS title,
        regexp_extract(value, '(?s)<text(?:\s[^>]*)?>(.*?)</text>', 1) AS text,
        regexp_extract(value, '(?s)<title>.*?</title>(.*)', 1) AS tail
    FROM dump_lines
    WHERE regexp_extract(value, '(?s)<title>(.*?)</title>', 1) <> ''
),
links AS (
    SELECT line_id, src, ordinal, split_part(piece, ']]', 1) AS dst
    FROM (
        SELECT line_id, title AS src, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS ordinal
        FROM (SELECT line_id, title, string_split(tail, '[[')[2:] AS pieces FROM pages)
    )
)
SELECT line_id, ordinal::INTEGER AS ordinal, src, dst FROM links
