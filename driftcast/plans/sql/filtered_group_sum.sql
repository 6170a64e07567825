-- Every request with the sum of shift_days over its series' requests with shift_months > 0.
SELECT request_id, series_id, shift_days, shift_months,
  CASE WHEN series_id IS NOT NULL THEN CAST(sum(shift_days) FILTER (WHERE shift_months > 0) OVER (PARTITION BY series_id) AS BIGINT) END AS group_sum
FROM report_requests
