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
tf AS (SELECT term, title, count(*) AS tf FROM tokens GROUP BY term, title),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT title)::DOUBLE AS n FROM pages)
SELECT tf.term, tf.title, tf.tf, df.df, tf.tf * ln(n.n / df.df) * 0.43::DOUBLE AS score
FROM tf JOIN df ON df.term = tf.term CROSS JOIN n
