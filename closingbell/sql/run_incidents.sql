WITH fails AS (SELECT f.pipeline_name, f.timestamp,
  (SELECT max(s.timestamp) FROM pipeline_logs s WHERE s.status = 'success'
     AND s.pipeline_name IS NOT DISTINCT FROM f.pipeline_name AND s.timestamp < f.timestamp) AS last_success_at,
  (SELECT min(s.timestamp) FROM pipeline_logs s WHERE s.status = 'success'
     AND s.pipeline_name IS NOT DISTINCT FROM f.pipeline_name AND s.timestamp >= f.timestamp) AS resolved_at,
  regexp_replace(regexp_replace(list_filter(string_split(f.logs, chr(10)),
    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') <> '')[-1], '^\s+|\s+$', '', 'g'),
    'access_key=[^&\s''"]*', 'access_key=***', 'g') AS error
  FROM pipeline_logs f WHERE f.status = 'fail')
SELECT pipeline_name, min(timestamp) AS started_at, last_success_at, resolved_at, count(*) AS failures,
  coalesce(list(DISTINCT error ORDER BY error) FILTER (error IS NOT NULL), []) AS errors
FROM fails GROUP BY pipeline_name, last_success_at, resolved_at
