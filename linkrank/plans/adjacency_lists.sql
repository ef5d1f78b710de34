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
),
nodes AS (SELECT DISTINCT title FROM pages),
edges AS (SELECT src, dst FROM links WHERE dst IN (SELECT title FROM nodes))
SELECT n.title, 1.0::DOUBLE AS rank,
    coalesce(list(e.dst ORDER BY e.dst) FILTER (WHERE e.dst IS NOT NULL), []::VARCHAR[]) AS links
FROM nodes n LEFT JOIN edges e ON e.src = n.title GROUP BY n.title
