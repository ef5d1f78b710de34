SELECT batch_id, target, row_key, count(*) AS changes,
    count(*) FILTER (WHERE changed_at = latest) >= 2 AS tied
FROM (SELECT *, max(changed_at) OVER (PARTITION BY batch_id, target, row_key) AS latest FROM table_changes)
GROUP BY batch_id, target, row_key HAVING count(*) >= 2
