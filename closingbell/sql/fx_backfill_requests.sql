WITH missing AS (
  SELECT p.date, count(*) AS prices FROM stock_price p
  WHERE p.close > 0 AND NOT isnan(p.close)
    AND NOT EXISTS (SELECT 1 FROM currency_exchange_rate r WHERE r.date = p.date)
  GROUP BY p.date
)
SELECT date AS request_date, prices, CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS day_rank FROM missing
