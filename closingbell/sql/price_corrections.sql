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
)
SELECT w.date, w.symbol, CASE WHEN isnan(p.close) THEN NULL ELSE p.close END AS old_close, w.close AS new_close,
  CASE WHEN isnan(p.volume) THEN NULL ELSE p.volume END AS old_volume, w.volume AS new_volume
FROM winners w JOIN stock_price p ON p.date = w.date AND p.symbol = w.symbol
WHERE (CASE WHEN isnan(p.open) THEN NULL ELSE p.open END) IS DISTINCT FROM w.open
   OR (CASE WHEN isnan(p.high) THEN NULL ELSE p.high END) IS DISTINCT FROM w.high
   OR (CASE WHEN isnan(p.low) THEN NULL ELSE p.low END) IS DISTINCT FROM w.low
   OR (CASE WHEN isnan(p.close) THEN NULL ELSE p.close END) IS DISTINCT FROM w.close
   OR (CASE WHEN isnan(p.volume) THEN NULL ELSE p.volume END) IS DISTINCT FROM w.volume
   OR p.exchange IS DISTINCT FROM w.exchange
