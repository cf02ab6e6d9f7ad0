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
)
SELECT date, symbol, 'USD' AS currency, close_usd AS close, volume FROM converted
UNION ALL SELECT date, symbol, 'EUR', close_eur, volume FROM converted
UNION ALL SELECT date, symbol, 'CNY', close_cny, volume FROM converted
UNION ALL SELECT date, symbol, 'INR', close_inr, volume FROM converted
UNION ALL SELECT date, symbol, 'AUD', close_aud, volume FROM converted
