WITH parsed AS (
    SELECT line_id, title, well_formed,
        CASE WHEN well_formed THEN split_part(rest, ']]', 1) END AS rank_text,
        CASE WHEN NOT well_formed THEN NULL
             WHEN pieces = ['[]'] THEN []::VARCHAR[] ELSE pieces END AS links
    FROM (
        SELECT line_id, title, rest, well_formed,
            string_split(substr(rest, strpos(rest, ']]') + 2), '|')[2:] AS pieces
        FROM (
            SELECT line_id,
                CASE WHEN strpos(value, chr(9)) > 0 THEN split_part(value, chr(9), 1) END AS title,
                substr(value, strpos(value, chr(9)) + 1) AS rest,
                strpos(value, chr(9)) > 0 AND strpos(substr(value, strpos(value, chr(9)) + 1), ']]') > 0 AS well_formed
            FROM graph_lines
        )
    )
    WHERE title IS NULL OR title <> '[]'
),
usable AS (SELECT * FROM parsed WHERE well_formed AND (regexp_full_match(rank_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(rank_text AS DOUBLE)), false))),
start AS (SELECT title, CAST(arg_max(rank_text, line_id) AS DOUBLE) AS r FROM usable GROUP BY title),
edges AS (SELECT src, dst FROM (SELECT title AS src, unnest(links) AS dst FROM usable) WHERE dst IN (SELECT title FROM start)),
outdeg AS (SELECT s.title, s.r, count(e.src) AS out_degree FROM start s LEFT JOIN edges e ON e.src = s.title GROUP BY s.title, s.r),
totals AS (SELECT count(*)::DOUBLE AS n, coalesce(sum(r) FILTER (WHERE out_degree = 0), 0.0) AS mass FROM outdeg),
incoming AS (SELECT e.dst AS title, sum(o.r / o.out_degree) AS s FROM edges e JOIN outdeg o ON o.title = e.src GROUP BY e.dst)
SELECT o.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.s, 0.0) + 0.85::DOUBLE * t.mass / t.n AS rank
FROM outdeg o LEFT JOIN incoming i ON i.title = o.title CROSS JOIN totals t
