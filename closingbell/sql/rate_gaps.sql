WITH bounds AS (SELECT min(date) AS a, max(date) AS b FROM currency_exchange_rate),
days AS (SELECT CAST(d AS DATE) AS day FROM bounds, range(a, b + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
missing AS (SELECT day FROM days WHERE day NOT IN (SELECT date FROM currency_exchange_rate)),
grouped AS (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM missing)
SELECT min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days FROM grouped GROUP BY grp
