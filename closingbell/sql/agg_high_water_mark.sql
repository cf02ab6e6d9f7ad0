SELECT 'serving_stock_price' AS table_name, max(date) AS high_water_mark FROM serving_stock_price
UNION ALL
SELECT 'serving_currency_exchange_rate', max(date) FROM serving_currency_exchange_rate
