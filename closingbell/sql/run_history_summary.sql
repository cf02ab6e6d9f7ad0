WITH runs AS (
  SELECT pipeline_name, run_id,
    bool_or(status = 'start') AS has_start, bool_or(status = 'success') AS ok, bool_or(status = 'fail') AS bad,
    min(timestamp) FILTER (WHERE status = 'start') AS fs, max(timestamp) FILTER (WHERE status = 'start') AS ls
  FROM pipeline_logs GROUP BY pipeline_name, run_id
)
SELECT pipeline_name, count(*) AS runs, count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE bad) AS failed,
  count(*) FILTER (WHERE has_start AND NOT ok AND NOT bad) AS unfinished, min(fs) AS first_start, max(ls) AS last_start
FROM runs GROUP BY pipeline_name
