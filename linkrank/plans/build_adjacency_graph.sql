WITH kv AS (
    SELECT line_id, value, strpos(value, chr(9)) > 0 AS has_tab, split_part(value, chr(9), 1) AS key,
        CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1) ELSE '' END AS rest
    FROM edge_lines
),
nodes AS (SELECT DISTINCT key AS title FROM kv WHERE has_tab AND rest = '[]' AND key <> '[]'),
edges AS (
    SELECT key AS src, rest AS dst FROM kv
    WHERE has_tab AND strpos(rest, chr(9)) = 0 AND key IN (SELECT title FROM nodes) AND rest IN (SELECT title FROM nodes)
)
SELECT n.title, 1.0::DOUBLE AS rank,
    coalesce(list(e.dst ORDER BY e.dst) FILTER (WHERE e.dst IS NOT NULL), []::VARCHAR[]) AS links,
    count(e.dst) AS out_degree
FROM nodes n LEFT JOIN edges e ON e.src = n.title GROUP BY n.title
