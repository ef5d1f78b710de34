WITH decided AS (
    SELECT target, row_key,
        arg_max(op, (changed_at, change_id)) AS op, arg_max(value, (changed_at, change_id)) AS value,
        max((changed_at, change_id)) AS w
    FROM table_changes
    WHERE NOT (op = 'put' AND value IS NULL)
        AND NOT (op = 'put' AND target = 'ranks' AND NOT (regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(value AS DOUBLE)), false)))
    GROUP BY target, row_key
)
SELECT target, row_key, value, w[1] AS changed_at, w[2] AS change_id FROM decided WHERE op = 'put'
