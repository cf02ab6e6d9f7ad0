WITH f AS (SELECT pipeline_name, run_id, timestamp AS failed_at,
  list_filter(string_split(logs, chr(10)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') <> '') AS lines
  FROM pipeline_logs WHERE status = 'fail')
SELECT pipeline_name, run_id, failed_at,
  CASE WHEN len(lines) > 0 THEN regexp_replace(lines[-1], '^\s+|\s+$', '', 'g') END AS error_line FROM f
