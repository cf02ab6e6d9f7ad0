WITH home AS (
  SELECT symbol, arg_max(exchange, date) FILTER (exchange IS NOT NULL) AS exchange, min(date) AS first, max(date) AS last
  FROM stock_price GROUP BY symbol
), sessions AS (
  SELECT exchange, date, row_number() OVER (PARTITION BY exchange ORDER BY date) AS number
  FROM (SELECT DISTINCT exchange, date FROM stock_price WHERE exchange IS NOT NULL)
), missing AS (
  SELECT symbol, exchange, s.date, number, number - row_number() OVER (PARTITION BY symbol ORDER BY s.date) AS run
  FROM home h JOIN sessions s USING (exchange)
  WHERE s.date BETWEEN first AND last
    AND NOT EXISTS (SELECT 1 FROM stock_price p WHERE p.symbol = h.symbol AND p.date = s.date)
)
SELECT symbol, exchange, min(date) AS date_from, max(date) AS date_to, count(*)::INT AS sessions
FROM missing GROUP BY symbol, exchange, run
