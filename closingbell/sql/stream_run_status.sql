SELECT pipeline_name, run_id,
  CASE WHEN bool_or(status = 'fail') THEN 'fail' WHEN bool_or(status = 'success') THEN 'success' ELSE 'running' END AS status,
  max(timestamp) AS last_event_at
FROM pipeline_logs GROUP BY pipeline_name, run_id
