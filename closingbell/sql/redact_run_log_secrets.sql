SELECT pipeline_name, run_id, timestamp, status,
  regexp_replace(config, 'access_key=[^&\s''"]*', 'access_key=***', 'g') AS config,
  regexp_replace(logs, 'access_key=[^&\s''"]*', 'access_key=***', 'g') AS logs
FROM pipeline_logs
