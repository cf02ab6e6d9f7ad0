WITH pm AS (SELECT max(date) AS m FROM serving_stock_price),
rm AS (SELECT max(date) AS m FROM serving_currency_exchange_rate),
pc AS (SELECT count(*) AS n FROM stock_price, pm WHERE pm.m IS NULL OR date > pm.m),
rc AS (SELECT count(*) AS n FROM currency_exchange_rate, rm WHERE rm.m IS NULL OR date > rm.m),
pa AS (SELECT count(*) AS n FROM (
  SELECT date, symbol FROM serving_stock_price UNION SELECT date, symbol FROM stock_price, pm WHERE pm.m IS NULL OR date > pm.m)),
ra AS (SELECT count(*) AS n FROM (
  SELECT date FROM serving_currency_exchange_rate UNION SELECT date FROM currency_exchange_rate, rm WHERE rm.m IS NULL OR date > rm.m))
SELECT 'serving_currency_exchange_rate' AS table_name, rm.m AS mark, rc.n AS rows_copied, ra.n AS rows_after FROM rm, rc, ra
UNION ALL
SELECT 'serving_stock_price', pm.m, pc.n, pa.n FROM pm, pc, pa
