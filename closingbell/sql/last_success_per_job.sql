WITH names AS (SELECT DISTINCT pipeline_name FROM pipeline_logs),
s AS (SELECT pipeline_name, run_id, timestamp FROM pipeline_logs WHERE status = 'success'
      QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY timestamp DESC, run_id DESC) = 1)
SELECT n.pipeline_name, s.run_id, s.timestamp AS last_success_at FROM names n LEFT JOIN s USING (pipeline_name)
