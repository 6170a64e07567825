-- Mean of the last 7 rows' values per series; NULL until 7 rows exist or when any of them is NULL.
SELECT poll_id, series_id, ts, value,
  CASE WHEN count(*) OVER w = 7 AND count(value) OVER w = 7 THEN avg(value) OVER w END AS avg_value
FROM count_polls WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY series_id ORDER BY ts, value NULLS FIRST, poll_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
