WITH v AS (
  SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS trade_date
  FROM eod_records
), valid AS (SELECT * FROM v WHERE symbol IS NOT NULL AND trade_date IS NOT NULL), winners AS (
  SELECT trade_date AS date, symbol, close, CASE WHEN split_factor > 0 AND NOT isnan(split_factor) THEN split_factor ELSE 1 END AS factor
  FROM valid QUALIFY row_number() OVER (PARTITION BY trade_date, symbol ORDER BY fetched_at DESC, batch_id DESC) = 1
), converted AS (
  SELECT w.symbol, w.date, date_trunc('month', w.date) AS month, close AS usd, close / rate_usd AS eur, close / rate_usd * rate_cny AS cny,
    close / rate_usd * rate_inr AS inr, close / rate_usd * rate_aud AS aud
  FROM winners w JOIN currency_exchange_rate r ON r.date = w.date WHERE close > 0 AND NOT isnan(close)
), ends AS (
  SELECT * FROM converted QUALIFY row_number() OVER (PARTITION BY symbol, month ORDER BY date DESC) = 1
)
SELECT e.symbol, strftime(e.month, '%Y-%m') AS month, s.date AS from_date, e.date AS to_date,
  e.usd / s.usd * f.x AS growth_usd, e.eur / s.eur * f.x AS growth_eur, e.cny / s.cny * f.x AS growth_cny,
  e.inr / s.inr * f.x AS growth_inr, e.aud / s.aud * f.x AS growth_aud
FROM ends e JOIN ends s ON s.symbol = e.symbol AND s.month + INTERVAL 1 MONTH = e.month,
  LATERAL (SELECT product(factor) AS x FROM winners w WHERE w.symbol = e.symbol AND w.date > s.date AND w.date <= e.date) f
