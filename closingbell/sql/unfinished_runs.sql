SELECT pipeline_name, run_id, min(timestamp) FILTER (WHERE status = 'start') AS started_at
FROM pipeline_logs GROUP BY pipeline_name, run_id
HAVING bool_or(status = 'start') AND NOT bool_or(status IN ('success', 'fail'))
