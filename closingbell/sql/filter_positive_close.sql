SELECT * FROM stock_price WHERE close > 0 AND NOT isnan(close)
