SELECT line_id, src, dst FROM (
    SELECT line_id, strpos(value, chr(9)) > 0 AS has_tab, split_part(value, chr(9), 1) AS src,
        substr(value, strpos(value, chr(9)) + 1) AS dst
    FROM edge_lines
)
WHERE has_tab AND src <> '[]' AND dst <> '[]' AND dst <> '' AND strpos(dst, chr(9)) = 0
