-- Per tracked series: rows, NULL fields, repeats, dips, empty days, late rows and time span.
WITH b AS (
  SELECT series_id, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    count(*) FILTER (WHERE value IS NULL) AS null_value,
    count(*) FILTER (WHERE ts IS NOT NULL AND updated > ts + INTERVAL 1 HOUR) AS late_rows,
    min(ts) AS first_ts, max(ts) AS last_ts
  FROM count_polls GROUP BY 1),
r AS (SELECT series_id, count(*) - count(DISTINCT (ts, value)) AS repeats FROM count_polls WHERE ts IS NOT NULL GROUP BY 1),
dd AS (SELECT series_id, count(*) FILTER (WHERE change < 0) AS decreases FROM (
  SELECT series_id, value - lag(value) OVER (PARTITION BY series_id ORDER BY ts, value NULLS FIRST, poll_id) AS change
  FROM count_polls WHERE ts IS NOT NULL) GROUP BY 1),
days AS (SELECT series_id, count(DISTINCT CAST(ts AS DATE)) AS with_rows,
  date_diff('day', min(CAST(ts AS DATE)), max(CAST(ts AS DATE))) + 1 AS span FROM count_polls WHERE ts IS NOT NULL GROUP BY 1)
SELECT t.series_id, coalesce(b.rows, 0) AS rows, coalesce(b.null_ts, 0) AS null_ts, coalesce(b.null_value, 0) AS null_value,
  coalesce(r.repeats, 0) AS repeats, coalesce(dd.decreases, 0) AS decreases,
  coalesce(days.span - days.with_rows, 0) AS empty_days, coalesce(b.late_rows, 0) AS late_rows, b.first_ts, b.last_ts
FROM tracked_series t LEFT JOIN b USING (series_id) LEFT JOIN r USING (series_id) LEFT JOIN dd USING (series_id)
  LEFT JOIN days USING (series_id)
