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
)
SELECT line_id, 'malformed' AS problem, NULL::VARCHAR AS detail FROM parsed WHERE NOT well_formed
UNION ALL
SELECT line_id, 'bad_rank', rank_text FROM parsed WHERE well_formed AND NOT (regexp_full_match(rank_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(rank_text AS DOUBLE)), false))
UNION ALL
SELECT line_id, 'missing_target', detail FROM (SELECT line_id, unnest(links) AS detail FROM parsed WHERE well_formed)
WHERE detail NOT IN (SELECT title FROM parsed WHERE title IS NOT NULL)
