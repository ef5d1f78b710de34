WITH index_valid AS (
    SELECT line_id, split_part(value, chr(9), 1) AS term, substr(value, strpos(value, chr(9)) + 1) AS listing
    FROM index_lines
    WHERE strpos(value, chr(9)) > 0 AND split_part(value, chr(9), 1) <> ''
),
index_table AS (
    SELECT term, listing, list_filter(string_split(listing, '##'), lambda x: x <> '') AS titles
    FROM (SELECT term, arg_max(listing, line_id) AS listing FROM index_valid GROUP BY term)
)
SELECT term, titles FROM index_table
