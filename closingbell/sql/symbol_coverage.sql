SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       count(*) FILTER (WHERE close IS NULL OR isnan(close) OR close <= 0) AS bad_close_rows
FROM stock_price GROUP BY symbol
