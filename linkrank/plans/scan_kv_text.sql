SELECT line_id, split_part(value, chr(9), 1) AS key,
    CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1) ELSE '' END AS value
FROM rank_lines
