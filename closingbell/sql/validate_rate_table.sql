WITH checks AS (
  SELECT date, list_filter([
    CASE WHEN base IS NULL OR base <> 'EUR' THEN 'wrong_base' END,
    CASE WHEN rate_usd IS NULL OR isnan(rate_usd) THEN 'usd_missing' END,
    CASE WHEN rate_usd <= 0 THEN 'usd_not_positive' END,
    CASE WHEN rate_cny <= 0 OR rate_inr <= 0 OR rate_aud <= 0 THEN 'other_not_positive' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM currency_exchange_rate
)
SELECT date, problems FROM checks WHERE len(problems) > 0
