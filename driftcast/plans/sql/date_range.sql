-- Monthly dates from start to end; months lacking the start's day of month are skipped.
WITH r AS (SELECT *,
  CASE WHEN regexp_full_match(trim(period_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(period_start), '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(trim(period_start), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(period_start), '%Y-%m-%d %H:%M:%S') AS DATE)
       WHEN regexp_full_match(trim(period_start), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(period_start), '%m/%d/%Y') AS DATE)
       WHEN regexp_full_match(trim(period_start), '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN CAST(try_strptime(trim(period_start), '%d %b %Y') AS DATE) END AS start_date,
  CASE WHEN regexp_full_match(trim(period_end), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(period_end), '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(trim(period_end), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(trim(period_end), '%Y-%m-%d %H:%M:%S') AS DATE)
       WHEN regexp_full_match(trim(period_end), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(period_end), '%m/%d/%Y') AS DATE)
       WHEN regexp_full_match(trim(period_end), '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN CAST(try_strptime(trim(period_end), '%d %b %Y') AS DATE) END AS end_date
FROM report_requests)
, c AS (
  SELECT request_id, k, CAST(start_date + to_months(k) AS DATE) AS d, start_date, end_date
  FROM r, range(0, 12 * (year(end_date) - year(start_date)) + month(end_date) - month(start_date) + 1) t(k)
  WHERE start_date <= end_date)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY k) - 1 AS INTEGER) AS i, d
FROM c WHERE day(d) = day(start_date) AND d <= end_date
