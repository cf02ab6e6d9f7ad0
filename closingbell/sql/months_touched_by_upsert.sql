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
SELECT strftime(w.date, '%Y-%m') AS month,
  count(*) FILTER (WHERE p.symbol IS NULL) AS keys_inserted, count(*) FILTER (WHERE p.symbol IS NOT NULL) AS keys_updated
FROM winners w LEFT JOIN stock_price p ON p.date = w.date AND p.symbol = w.symbol GROUP BY 1
