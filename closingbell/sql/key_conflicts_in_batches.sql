WITH v AS (
  SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS trade_date
  FROM eod_records
), valid AS (SELECT * FROM v WHERE symbol IS NOT NULL AND trade_date IS NOT NULL)
SELECT batch_id, trade_date AS date, symbol, count(*) AS versions FROM (SELECT DISTINCT * FROM valid) GROUP BY batch_id, trade_date, symbol HAVING count(*) > 1
