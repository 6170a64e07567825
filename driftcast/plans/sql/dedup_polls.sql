-- One row per (series_id, ts, value), NULL value equal to NULL: the smallest poll_id.
SELECT poll_id, updated, series_id, ts, value, origin FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, ts, value ORDER BY poll_id) AS rn
  FROM count_polls WHERE ts IS NOT NULL) WHERE rn = 1
