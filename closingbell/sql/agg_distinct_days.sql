SELECT p.symbol, count(DISTINCT p.date) AS total_days FROM stock_price p
WHERE p.close > 0 AND NOT isnan(p.close)
  AND EXISTS (SELECT 1 FROM currency_exchange_rate r WHERE r.date = p.date)
GROUP BY p.symbol
