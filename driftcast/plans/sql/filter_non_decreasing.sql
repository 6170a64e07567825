-- Observations whose change from the previous observation of the series is zero or positive.
SELECT * FROM (
  SELECT poll_id, series_id, ts, value,
    value - lag(value) OVER (PARTITION BY series_id ORDER BY ts, value NULLS FIRST, poll_id) AS change
  FROM count_polls WHERE ts IS NOT NULL) WHERE change >= 0
