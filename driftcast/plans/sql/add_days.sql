-- Start date and arrival time shifted by signed days.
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
SELECT request_id, CAST(start_date + shift_days AS DATE) AS shifted_date, requested_at + to_days(shift_days) AS shifted_at FROM r
