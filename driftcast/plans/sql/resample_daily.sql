-- Mean observed count for every calendar day of each series, empty days included.
WITH d AS (
  SELECT series_id, CAST(ts AS DATE) AS day, avg(value) AS mean_value, count(*) AS n_rows
  FROM count_polls WHERE ts IS NOT NULL GROUP BY 1, 2),
rng AS (SELECT series_id, min(day) AS a, max(day) AS b FROM d GROUP BY 1),
cal AS (SELECT series_id, CAST(g AS DATE) AS day FROM rng, generate_series(a, b, INTERVAL 1 DAY) t(g))
SELECT c.series_id, c.day, d.mean_value, CAST(coalesce(d.n_rows, 0) AS BIGINT) AS n_rows
FROM cal c LEFT JOIN d USING (series_id, day)
