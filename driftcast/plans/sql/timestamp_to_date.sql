-- Arrival times cut to dates.
SELECT request_id, requested_at, CAST(requested_at AS DATE) AS requested_date FROM report_requests
