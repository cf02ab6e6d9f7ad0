WITH names AS (SELECT DISTINCT pipeline_name FROM pipeline_logs UNION SELECT 'new_pipeline')
SELECT n.pipeline_name, CAST(coalesce(max(l.run_id), 0) + 1 AS INTEGER) AS next_run_id
FROM names n LEFT JOIN pipeline_logs l ON l.pipeline_name = n.pipeline_name
GROUP BY n.pipeline_name
