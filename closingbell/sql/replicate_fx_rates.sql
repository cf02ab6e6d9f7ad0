WITH mark AS (SELECT max(date) AS m FROM serving_currency_exchange_rate),
copied AS (SELECT s.* FROM currency_exchange_rate s, mark WHERE mark.m IS NULL OR s.date > mark.m)
SELECT date, base, rate_usd, rate_cny, rate_inr, rate_aud FROM serving_currency_exchange_rate t
WHERE NOT EXISTS (SELECT 1 FROM copied c WHERE c.date = t.date)
UNION ALL
SELECT date, base, rate_usd, rate_cny, rate_inr, rate_aud FROM copied
