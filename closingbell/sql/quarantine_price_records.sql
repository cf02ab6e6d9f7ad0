WITH v AS (
  SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS trade_date
  FROM eod_records
), bad AS (
  SELECT * EXCLUDE (trade_date), CASE WHEN symbol IS NULL THEN 'null_symbol' ELSE 'bad_date' END AS reason
  FROM v WHERE symbol IS NULL OR trade_date IS NULL
)
SELECT batch_id, fetched_at, date, symbol, reason, count(*) AS copies FROM bad
GROUP BY batch_id, fetched_at, date, symbol, exchange, open, high, low, close, volume, adj_open, adj_high, adj_low,
         adj_close, adj_volume, split_factor, dividend, reason
