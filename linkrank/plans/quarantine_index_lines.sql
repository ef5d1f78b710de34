SELECT line_id, run_dir, reason FROM (
    SELECT line_id, run_dir,
        CASE
            WHEN strpos(value, chr(9)) = 0 THEN 'no_tab'
            WHEN split_part(value, chr(9), 1) = '' THEN 'empty_term'
            WHEN strpos(listing, '####') > 0 OR starts_with(listing, '##') THEN 'empty_slot'
            WHEN listing <> '' AND NOT ends_with(listing, '##') THEN 'no_trailer'
            WHEN len(list_distinct(titles)) < len(titles) THEN 'repeated_title'
        END AS reason
    FROM (
        SELECT line_id, run_dir, value, substr(value, strpos(value, chr(9)) + 1) AS listing,
            list_filter(string_split(substr(value, strpos(value, chr(9)) + 1), '##'), lambda x: x <> '') AS titles
        FROM index_lines
    )
) WHERE reason IS NOT NULL
