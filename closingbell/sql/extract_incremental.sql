SELECT date, symbol, open, high, low, close, volume, exchange FROM stock_price
WHERE (SELECT max(date) FROM serving_stock_price) IS NULL OR date > (SELECT max(date) FROM serving_stock_price)
