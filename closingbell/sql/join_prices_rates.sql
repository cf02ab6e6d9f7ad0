SELECT p.date, p.symbol, p.open, p.high, p.low, p.close, p.volume, p.exchange,
       r.base, r.rate_usd, r.rate_cny, r.rate_inr, r.rate_aud
FROM stock_price p JOIN currency_exchange_rate r ON p.date = r.date
