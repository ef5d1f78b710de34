SELECT line_id, dump_file, line_no,
    CASE
        WHEN regexp_full_match(value, '\s*') THEN 'empty'
        WHEN NOT regexp_matches(value, '(?s)<title>.*?</title>') THEN 'no_title'
        ELSE 'empty_title'
    END AS reason
FROM dump_lines
WHERE regexp_extract(value, '(?s)<title>(.*?)</title>', 1) = ''
