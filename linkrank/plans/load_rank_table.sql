WITH rank_valid AS (
    SELECT line_id, split_part(value, chr(9), 1) AS title, split_part(value, chr(9), 2) AS rank_text
    FROM rank_lines
    WHERE length(value) - length(replace(value, chr(9), '')) = 1
        AND split_part(value, chr(9), 1) <> ''
        AND (regexp_full_match(split_part(value, chr(9), 2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(split_part(value, chr(9), 2) AS DOUBLE)), false))
),
rank_table AS (
    SELECT title, arg_max(rank_text, line_id) AS rank_text, max(line_id) AS line_id,
        CAST(arg_max(rank_text, line_id) AS DOUBLE) AS rank
    FROM rank_valid GROUP BY title
)
SELECT title, rank FROM rank_table
