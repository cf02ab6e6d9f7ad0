WITH v AS (
  SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS trade_date
  FROM eod_records
), valid AS (SELECT * FROM v WHERE symbol IS NOT NULL AND trade_date IS NOT NULL), winners AS (
  SELECT trade_date AS date, symbol, close, CASE WHEN split_factor > 0 AND NOT isnan(split_factor) THEN split_factor ELSE 1 END AS factor
  FROM valid QUALIFY row_number() OVER (PARTITION BY trade_date, symbol ORDER BY fetched_at DESC, batch_id DESC) = 1
), held AS (
  SELECT date, symbol, close, product(factor) OVER (PARTITION BY symbol ORDER BY date) AS factor FROM winners
), wide AS (
  SELECT h.symbol, h.date, close * factor AS USD, close / rate_usd * factor AS EUR, close / rate_usd * rate_cny * factor AS CNY,
    close / rate_usd * rate_inr * factor AS INR, close / rate_usd * rate_aud * factor AS AUD
  FROM held h JOIN currency_exchange_rate r ON r.date = h.date WHERE close > 0 AND NOT isnan(close)
), vals AS (
  UNPIVOT wide ON USD, EUR, CNY, INR, AUD INTO NAME currency VALUE value
), pairs AS (
  SELECT a.symbol, a.currency, a.date AS high_date, a.value AS high, b.date AS low_date, 1 - b.value / a.value AS fall
  FROM vals a JOIN vals b ON a.symbol = b.symbol AND a.currency = b.currency AND a.date < b.date AND b.value < a.value * (1 - 1e-12)
), worst AS (
  SELECT symbol, currency, max(fall) AS fall FROM pairs GROUP BY ALL
), chosen AS (
  SELECT p.* FROM pairs p JOIN worst w ON p.symbol = w.symbol AND p.currency = w.currency AND p.fall >= w.fall * (1 - 1e-12)
  QUALIFY row_number() OVER (PARTITION BY p.symbol, p.currency ORDER BY low_date, high_date) = 1
)
SELECT symbol, currency, fall, high_date, low_date,
  (SELECT min(v.date) FROM vals v WHERE v.symbol = c.symbol AND v.currency = c.currency AND v.date > c.low_date
     AND v.value >= c.high * (1 - 1e-12)) AS recovered_on
FROM chosen c
