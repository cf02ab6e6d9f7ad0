SELECT date, symbol, open, high, low, close, volume, exchange,
       CASE WHEN (SELECT max(date) FROM serving_stock_price) IS NULL THEN 'full' ELSE 'incremental' END AS extract_type
FROM stock_price
WHERE (SELECT max(date) FROM serving_stock_price) IS NULL OR date > (SELECT max(date) FROM serving_stock_price)
