SELECT date, exchange, count(DISTINCT symbol) AS symbols,
       sum(CASE WHEN isnan(volume) THEN NULL ELSE volume END) AS total_volume,
       count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS rows_without_volume
FROM stock_price WHERE close > 0 AND NOT isnan(close)
GROUP BY date, exchange
