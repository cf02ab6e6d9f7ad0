WITH l AS (
  SELECT max(CASE WHEN regexp_matches(json_extract_string(body, '$.date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN CAST(try_strptime(json_extract_string(body, '$.date'), '%Y-%m-%d') AS DATE) END) AS d
  FROM fx_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.success') = 'BOOLEAN' AND json_extract(body, '$.success')::BOOLEAN
)
SELECT CAST(d - INTERVAL (k) DAY AS DATE) AS request_date, CAST(k + 1 AS INTEGER) AS day_rank
FROM l, range(0, 6) t(k) WHERE d IS NOT NULL
