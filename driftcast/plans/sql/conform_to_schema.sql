-- Request table fitted to the declared schema.
SELECT CAST(request_id AS BIGINT) AS request_id, CAST(series_id AS BIGINT) AS series_id, requested_at,
  CASE WHEN regexp_full_match(trim(period_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?') THEN CAST(try_strptime(substr(trim(period_start), 1, 10), '%Y-%m-%d') AS DATE) END AS period_start,
  CASE WHEN regexp_full_match(trim(period_end), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?') THEN CAST(try_strptime(substr(trim(period_end), 1, 10), '%Y-%m-%d') AS DATE) END AS period_end,
  CAST(shift_days AS BIGINT) AS shift_days, CAST(shift_months AS BIGINT) AS shift_months, CAST(NULL AS VARCHAR) AS note
FROM report_requests
