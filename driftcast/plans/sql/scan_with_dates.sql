-- Snapshot table with ts and updated cut to dates.
SELECT poll_id, CAST(updated AS DATE) AS updated, series_id, CAST(ts AS DATE) AS ts, value, origin FROM count_polls
