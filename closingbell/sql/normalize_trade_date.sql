SELECT date AS raw_date,
  CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS trade_date,
  count(*) AS records
FROM eod_records GROUP BY date
