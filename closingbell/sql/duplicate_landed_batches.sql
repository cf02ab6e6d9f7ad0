WITH g AS (SELECT batch_id, count(*) AS n FROM eod_records GROUP BY ALL)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows FROM (
  SELECT batch_id, fetched_at, date, symbol, exchange, open, high, low, close, volume, adj_open, adj_high, adj_low,
         adj_close, adj_volume, split_factor, dividend, count(*) AS n FROM eod_records GROUP BY ALL)
GROUP BY batch_id HAVING sum(n) > count(*)
