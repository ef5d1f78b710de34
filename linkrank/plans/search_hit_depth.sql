WITH pages AS (
    SELECT line_id, dump_file, line_no, fetched_at, value,
        regexp_extract(value, '(?s)<title>(.*?)</title>', 1) AS title,
        regexp_extract(value, '(?s)<text(?:\s[^>]*)?>(.*?)</text>', 1) AS text,
        regexp_extract(value, '(?s)<title>.*?</title>(.*)', 1) AS tail
    FROM dump_lines
    WHERE regexp_extract(value, '(?s)<title>(.*?)</title>', 1) <> ''
),
tokens AS (
    SELECT line_id, title, unnest(ts) AS term, generate_subscripts(ts, 1) AS ordinal
    FROM (SELECT line_id, title, regexp_extract_all(text, '[a-zA-Z]+') AS ts FROM pages)
),
postings AS (SELECT DISTINCT term, title FROM tokens),
requests AS (SELECT request_id, any_value(query) AS query, any_value(k) AS k FROM search_requests GROUP BY request_id),
matches AS (SELECT term AS query, count(*) AS matches FROM postings GROUP BY term)
SELECT r.request_id, r.query, coalesce(r.k, 10)::INTEGER AS k, coalesce(m.matches, 0) AS matches,
    least(greatest(coalesce(r.k, 10), 0), coalesce(m.matches, 0)) AS returned
FROM requests r LEFT JOIN matches m ON m.query = r.query
