-- First observed time each tracked series' value reached its target, and the largest value there.
WITH hits AS (
  SELECT p.series_id, p.ts, p.value FROM count_polls p JOIN tracked_series t USING (series_id)
  WHERE p.ts IS NOT NULL AND p.value IS NOT NULL AND p.value >= t.target),
f AS (SELECT series_id, min(ts) AS first_reached_ts FROM hits GROUP BY 1),
v AS (SELECT h.series_id, max(h.value) AS value_at FROM hits h JOIN f ON h.series_id = f.series_id AND h.ts = f.first_reached_ts GROUP BY 1)
SELECT t.series_id, t.target, f.first_reached_ts, v.value_at
FROM tracked_series t LEFT JOIN f USING (series_id) LEFT JOIN v USING (series_id)
