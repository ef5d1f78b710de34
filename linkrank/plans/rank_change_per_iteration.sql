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
edges AS (SELECT src, dst FROM links WHERE dst IN (SELECT title FROM nodes)),
outdeg AS (
    SELECT n.title, count(e.src) AS out_degree FROM nodes n LEFT JOIN edges e ON e.src = n.title GROUP BY n.title
),
totals AS (
    SELECT count(*)::DOUBLE AS n, (count(*) FILTER (WHERE out_degree = 0))::DOUBLE AS dangling FROM outdeg
),
incoming AS (
    SELECT e.dst AS title, sum(1.0::DOUBLE / o.out_degree) AS s FROM edges e JOIN outdeg o ON o.title = e.src GROUP BY e.dst
),
ranks AS (
    SELECT o.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.s, 0.0::DOUBLE) + 0.85::DOUBLE * t.dangling / t.n AS rank
    FROM outdeg o LEFT JOIN incoming i ON i.title = o.title CROSS JOIN totals t
)
SELECT 1 AS iteration, sum(abs(rank - 1.0)) AS total_change, max(abs(rank - 1.0)) AS max_change,
    (SELECT title FROM ranks ORDER BY floor(log10(rank)) DESC, round(rank / pow(10, floor(log10(rank))), 9) DESC, title LIMIT 1) AS top_title
FROM ranks
