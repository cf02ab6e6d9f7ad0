SELECT p.date, p.symbol, (p.close / r.rate_usd) * r.rate_cny AS value,
       round(printf('%.14e', (p.close / r.rate_usd) * r.rate_cny)::DECIMAL(38,18), 2)::DECIMAL(20,2) AS cents
FROM stock_price p JOIN currency_exchange_rate r ON p.date = r.date
WHERE p.close IS NOT NULL AND NOT isnan(p.close) AND r.rate_usd IS NOT NULL AND r.rate_cny IS NOT NULL
