WITH parsed AS (
  SELECT response_id, fetched_at, body,
    json_extract_string(body, '$.date') AS d, json_extract_string(body, '$.base') AS base
  FROM fx_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.success') = 'BOOLEAN' AND json_extract(body, '$.success')::BOOLEAN
), num AS (
  SELECT *, CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN json_type(body, '$.rates.USD') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(body, '$.rates.USD')::DOUBLE END AS rate_usd,
    CASE WHEN json_type(body, '$.rates.CNY') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(body, '$.rates.CNY')::DOUBLE END AS rate_cny,
    CASE WHEN json_type(body, '$.rates.INR') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(body, '$.rates.INR')::DOUBLE END AS rate_inr,
    CASE WHEN json_type(body, '$.rates.AUD') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(body, '$.rates.AUD')::DOUBLE END AS rate_aud
  FROM parsed
), winners AS (
  SELECT date, base, rate_usd, rate_cny, rate_inr, rate_aud FROM num
  WHERE date IS NOT NULL AND base = 'EUR' AND rate_usd > 0 AND NOT isnan(rate_usd)
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT date, base, rate_usd, rate_cny, rate_inr, rate_aud FROM currency_exchange_rate c
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.date = c.date)
UNION ALL SELECT * FROM winners
