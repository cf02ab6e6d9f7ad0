WITH v AS (
  SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS trade_date
  FROM eod_records
), valid AS (SELECT * FROM v WHERE symbol IS NOT NULL AND trade_date IS NOT NULL), winners AS (
  SELECT trade_date AS date, symbol,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, exchange
  FROM valid QUALIFY row_number() OVER (PARTITION BY trade_date, symbol ORDER BY fetched_at DESC, batch_id DESC) = 1
), usable AS (
  SELECT * FROM winners WHERE close > 0 AND NOT isnan(close)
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
SELECT * FROM converted
