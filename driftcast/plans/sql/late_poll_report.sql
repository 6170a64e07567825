-- Per series and observation day: rows, rows written over an hour late, longest delay, archive rows.
WITH p AS (SELECT *, CAST(floor((epoch_us(updated) - epoch_us(ts)) / 1e6) AS BIGINT) AS delay FROM count_polls WHERE ts IS NOT NULL)
SELECT series_id, CAST(ts AS DATE) AS day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_rows,
  max(delay) AS max_delay_s, count(*) FILTER (WHERE origin = 'archive') AS archive_rows
FROM p GROUP BY 1, 2
