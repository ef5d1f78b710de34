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
),
index_valid AS (
    SELECT line_id, split_part(value, chr(9), 1) AS term, substr(value, strpos(value, chr(9)) + 1) AS listing
    FROM index_lines
    WHERE strpos(value, chr(9)) > 0 AND split_part(value, chr(9), 1) <> ''
),
index_table AS (
    SELECT term, listing, list_filter(string_split(listing, '##'), lambda x: x <> '') AS titles
    FROM (SELECT term, arg_max(listing, line_id) AS listing FROM index_valid GROUP BY term)
),
requests AS (SELECT request_id, any_value(query) AS query, any_value(k) AS k FROM search_requests GROUP BY request_id)
SELECT request_id, position, title, rank FROM (
    SELECT q.request_id, coalesce(q.k, 10) AS k,
        (row_number() OVER (PARTITION BY q.request_id ORDER BY r.rank DESC, t.title))::INTEGER AS position,
        t.title, r.rank
    FROM requests q
    JOIN (SELECT DISTINCT term, unnest(titles) AS title FROM index_table) t ON t.term = q.query
    JOIN rank_table r ON r.title = t.title
) WHERE position <= k
