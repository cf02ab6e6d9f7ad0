WITH v AS (
  SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS trade_date
  FROM eod_records
), valid AS (SELECT * FROM v WHERE symbol IS NOT NULL AND trade_date IS NOT NULL), records AS (
  SELECT DISTINCT trade_date AS date, symbol, fetched_at, batch_id, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, exchange FROM valid
), compared AS (
  SELECT *, row_number() OVER w = 1 OR (open, high, low, close, volume, exchange) IS DISTINCT FROM
    (lag(open) OVER w, lag(high) OVER w, lag(low) OVER w, lag(close) OVER w, lag(volume) OVER w, lag(exchange) OVER w) AS starts
  FROM records WINDOW w AS (PARTITION BY date, symbol ORDER BY fetched_at, batch_id)
)
SELECT date, symbol, row_number() OVER w AS version, fetched_at AS known_from, lead(fetched_at) OVER w AS known_to,
  open, high, low, close, volume, exchange
FROM compared WHERE starts WINDOW w AS (PARTITION BY date, symbol ORDER BY fetched_at, batch_id)
