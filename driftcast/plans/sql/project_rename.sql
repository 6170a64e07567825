-- Snapshot columns renamed for reports.
SELECT poll_id AS id, series_id, ts AS observed_at, value AS package_count FROM count_polls
