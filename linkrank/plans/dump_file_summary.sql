SELECT dump_file, count(*) AS lines, count(*) FILTER (WHERE is_page) AS pages,
    count(*) FILTER (WHERE NOT is_page) AS rejected, count(*) FILTER (WHERE line_id > first_id) AS copies,
    min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM (
    SELECT dump_file, line_id, fetched_at,
        regexp_extract(value, '(?s)<title>(.*?)</title>', 1) <> '' AS is_page,
        min(line_id) OVER (PARTITION BY value) AS first_id
    FROM dump_lines
)
GROUP BY dump_file
