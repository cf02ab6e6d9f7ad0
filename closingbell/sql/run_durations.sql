WITH starts AS (SELECT pipeline_name, run_id, min(timestamp) AS started_at FROM pipeline_logs WHERE status = 'start' GROUP BY ALL),
ends AS (SELECT pipeline_name, run_id, timestamp AS ended_at, status FROM pipeline_logs WHERE status IN ('success', 'fail')
         QUALIFY row_number() OVER (PARTITION BY pipeline_name, run_id ORDER BY timestamp DESC, (status = 'fail') DESC) = 1)
SELECT s.pipeline_name, s.run_id, s.started_at, e.ended_at, e.status,
       (epoch_us(e.ended_at) - epoch_us(s.started_at)) / 1000000.0 AS duration_seconds
FROM starts s JOIN ends e USING (pipeline_name, run_id)
