WITH mark AS (SELECT max(date) AS m FROM serving_stock_price),
copied AS (SELECT s.* FROM stock_price s, mark WHERE mark.m IS NULL OR s.date > mark.m)
SELECT date, symbol, open, high, low, close, volume, exchange FROM serving_stock_price t
WHERE NOT EXISTS (SELECT 1 FROM copied c WHERE c.date = t.date AND c.symbol = t.symbol)
UNION ALL
SELECT date, symbol, open, high, low, close, volume, exchange FROM copied
