-- Request columns cast by the default type map; the last mention of a column wins.
SELECT request_id, CAST(series_id AS VARCHAR) AS series_id, requested_at,
  CASE WHEN regexp_full_match(trim(period_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?') THEN CAST(try_strptime(substr(trim(period_start), 1, 10), '%Y-%m-%d') AS DATE) END AS period_start,
  period_end, CAST(shift_days AS DOUBLE) AS shift_days, shift_months
FROM report_requests
