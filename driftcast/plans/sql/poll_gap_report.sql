-- Gaps longer than 24 hours between consecutive observations of each series.
WITH p AS (
  SELECT series_id, ts, lag(ts) OVER (PARTITION BY series_id ORDER BY ts, value NULLS FIRST, poll_id) AS gap_start
  FROM count_polls WHERE ts IS NOT NULL)
SELECT series_id, gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(ts) - epoch_us(gap_start)) / 3600e6 > 24
