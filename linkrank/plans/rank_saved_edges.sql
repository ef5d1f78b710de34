WITH kv AS (
    SELECT line_id, value, strpos(value, chr(9)) > 0 AS has_tab, split_part(value, chr(9), 1) AS key,
        CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1) ELSE '' END AS rest
    FROM edge_lines
),
nodes AS (SELECT DISTINCT key AS title FROM kv WHERE has_tab AND rest = '[]' AND key <> '[]'),
edges AS (
    SELECT key AS src, rest AS dst FROM kv
    WHERE has_tab AND strpos(rest, chr(9)) = 0 AND key IN (SELECT title FROM nodes) AND rest IN (SELECT title FROM nodes)
),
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
SELECT title, rank FROM ranks
