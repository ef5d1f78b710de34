SELECT line_id, run_dir, reason FROM (
    SELECT line_id, run_dir,
        CASE
            WHEN strpos(value, chr(9)) = 0 THEN 'no_tab'
            WHEN length(value) - length(replace(value, chr(9), '')) > 1 THEN 'extra_field'
            WHEN split_part(value, chr(9), 1) = '' THEN 'empty_title'
            WHEN NOT (regexp_full_match(split_part(value, chr(9), 2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(split_part(value, chr(9), 2) AS DOUBLE)), false)) THEN 'bad_rank'
        END AS reason
    FROM rank_lines
) WHERE reason IS NOT NULL
