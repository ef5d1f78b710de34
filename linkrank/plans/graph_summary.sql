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
SELECT
    (SELECT count(*) FROM nodes) AS pages,
    (SELECT count(*) FROM links) AS links,
    (SELECT count(*) FROM edges) AS edges,
    (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS distinct_edges,
    (SELECT count(*) FROM edges WHERE src = dst) AS self_links,
    (SELECT count(*) FROM nodes WHERE title NOT IN (SELECT src FROM edges)) AS dangling,
    (SELECT count(*) FROM nodes WHERE title NOT IN (SELECT dst FROM edges)) AS no_in_link,
    (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM edges GROUP BY dst)) AS max_in_degree
