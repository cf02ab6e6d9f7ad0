SELECT p.date, p.symbol, p.close FROM stock_price p
WHERE p.close > 0 AND NOT isnan(p.close)
  AND NOT EXISTS (SELECT 1 FROM currency_exchange_rate r WHERE r.date = p.date)
