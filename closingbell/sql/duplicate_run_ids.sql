SELECT pipeline_name, run_id, count(*) AS starts, min(timestamp) AS first_start, max(timestamp) AS last_start
FROM pipeline_logs WHERE status = 'start' GROUP BY pipeline_name, run_id HAVING count(*) >= 2
