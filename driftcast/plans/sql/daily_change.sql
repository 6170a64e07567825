-- Daily level (filled mean) from 2016-12-01, kept non-negative day-over-day change, and the
-- 7-kept-row moving average of the change.
WITH d AS (SELECT series_id, CAST(ts AS DATE) AS day, avg(value) AS m FROM count_polls
           WHERE ts IS NOT NULL AND ts >= TIMESTAMP '2016-12-01 00:00:00' GROUP BY 1, 2),
rng AS (SELECT series_id, min(day) AS a, max(day) AS b FROM d GROUP BY 1),
cal AS (SELECT series_id, CAST(g AS DATE) AS day FROM rng, generate_series(a, b, INTERVAL 1 DAY) t(g)),
dense AS (SELECT c.series_id, c.day, d.m FROM cal c LEFT JOIN d USING (series_id, day)),
nb AS (
  SELECT *,
    last_value(CASE WHEN m IS NOT NULL THEN day END IGNORE NULLS) OVER w0 AS d0,
    last_value(m IGNORE NULLS) OVER w0 AS v0,
    first_value(CASE WHEN m IS NOT NULL THEN day END IGNORE NULLS) OVER w1 AS d1,
    first_value(m IGNORE NULLS) OVER w1 AS v1
  FROM dense
  WINDOW w0 AS (PARTITION BY series_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w1 AS (PARTITION BY series_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
lv AS (
  SELECT series_id, day,
    CASE WHEN m IS NOT NULL THEN m
         WHEN d0 IS NOT NULL AND d1 IS NOT NULL THEN v0 + (v1 - v0) * CAST(day - d0 AS DOUBLE) / CAST(d1 - d0 AS DOUBLE)
         WHEN d0 IS NOT NULL THEN v0 END AS level
  FROM nb),
ch AS (SELECT series_id, day, level, level - lag(level) OVER (PARTITION BY series_id ORDER BY day) AS change FROM lv),
kept AS (SELECT * FROM ch WHERE change >= 0)
SELECT series_id, day, level, change,
  CASE WHEN count(change) OVER w = 7 THEN avg(change) OVER w END AS change_avg
FROM kept WINDOW w AS (PARTITION BY series_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
