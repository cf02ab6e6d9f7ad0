WITH mark AS (SELECT max(date) AS m FROM serving_stock_price),
r AS (SELECT * FROM stock_price, mark WHERE date <= mark.m),
s AS (SELECT * FROM serving_stock_price, mark WHERE date <= mark.m),
j AS (
  SELECT coalesce(r.date, s.date) AS date, coalesce(r.symbol, s.symbol) AS symbol,
    CASE WHEN s.symbol IS NULL THEN 'missing_in_serving'
         WHEN r.symbol IS NULL THEN 'missing_in_raw'
         WHEN (r.open IS DISTINCT FROM s.open AND NOT (isnan(r.open) AND isnan(s.open)))
           OR (r.high IS DISTINCT FROM s.high AND NOT (isnan(r.high) AND isnan(s.high)))
           OR (r.low IS DISTINCT FROM s.low AND NOT (isnan(r.low) AND isnan(s.low)))
           OR (r.close IS DISTINCT FROM s.close AND NOT (isnan(r.close) AND isnan(s.close)))
           OR (r.volume IS DISTINCT FROM s.volume AND NOT (isnan(r.volume) AND isnan(s.volume)))
           OR r.exchange IS DISTINCT FROM s.exchange THEN 'different' END AS status
  FROM r FULL OUTER JOIN s ON r.date = s.date AND r.symbol = s.symbol
)
SELECT date, symbol, status FROM j WHERE status IS NOT NULL
