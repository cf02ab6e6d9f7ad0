SELECT date, symbol, open, high, low, close, volume, exchange FROM stock_price
