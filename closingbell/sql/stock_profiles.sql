WITH usable AS (
  SELECT * FROM stock_price WHERE close > 0 AND NOT isnan(close)
), joined AS (
  SELECT p.date, p.symbol, p.close, p.volume, r.rate_usd, r.rate_cny, r.rate_inr, r.rate_aud
  FROM usable p JOIN currency_exchange_rate r ON p.date = r.date
), vals AS (
  SELECT date, symbol, close AS v_usd, close / rate_usd AS v_eur,
         (close / rate_usd) * rate_cny AS v_cny, (close / rate_usd) * rate_inr AS v_inr,
         (close / rate_usd) * rate_aud AS v_aud,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM joined
), converted AS (
  SELECT date, symbol,
    round(printf('%.14e', v_usd)::DECIMAL(38,18), 2)::DECIMAL(20,2) AS close_usd,
    round(printf('%.14e', v_eur)::DECIMAL(38,18), 2)::DECIMAL(20,2) AS close_eur,
    round(printf('%.14e', v_cny)::DECIMAL(38,18), 2)::DECIMAL(20,2) AS close_cny,
    round(printf('%.14e', v_inr)::DECIMAL(38,18), 2)::DECIMAL(20,2) AS close_inr,
    round(printf('%.14e', v_aud)::DECIMAL(38,18), 2)::DECIMAL(20,2) AS close_aud,
    volume
  FROM vals
), stats AS (
  SELECT symbol, CASE WHEN count(close_usd) = 0 THEN NULL ELSE (((2 * sum(CAST(close_usd * 100 AS HUGEINT)) + count(close_usd)) // (2 * count(close_usd)))::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) END AS avg_close_usd, CASE WHEN count(close_eur) = 0 THEN NULL ELSE (((2 * sum(CAST(close_eur * 100 AS HUGEINT)) + count(close_eur)) // (2 * count(close_eur)))::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) END AS avg_close_eur, CASE WHEN count(close_cny) = 0 THEN NULL ELSE (((2 * sum(CAST(close_cny * 100 AS HUGEINT)) + count(close_cny)) // (2 * count(close_cny)))::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) END AS avg_close_cny, CASE WHEN count(close_inr) = 0 THEN NULL ELSE (((2 * sum(CAST(close_inr * 100 AS HUGEINT)) + count(close_inr)) // (2 * count(close_inr)))::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) END AS avg_close_inr, CASE WHEN count(close_aud) = 0 THEN NULL ELSE (((2 * sum(CAST(close_aud * 100 AS HUGEINT)) + count(close_aud)) // (2 * count(close_aud)))::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) END AS avg_close_aud,
    sum(volume) AS total_volume, count(DISTINCT date) AS total_days, min(date) AS first_date, max(date) AS last_date
  FROM converted GROUP BY symbol
)
SELECT c.date, c.symbol, s.avg_close_usd, s.avg_close_eur, s.avg_close_cny, s.avg_close_inr, s.avg_close_aud, s.total_volume, s.total_days FROM converted c JOIN stats s ON c.symbol = s.symbol
