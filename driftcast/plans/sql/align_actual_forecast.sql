-- Observed means per distinct time from 2016-12-01 beside the hourly forecast, over the union of times.
WITH p AS (SELECT * FROM count_polls WHERE ts IS NOT NULL AND ts >= TIMESTAMP '2016-12-01 00:00:00'),
d AS (SELECT series_id, CAST(ts AS DATE) AS day, avg(value) AS m FROM p GROUP BY 1, 2),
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
ch AS (SELECT series_id, day, level - lag(level) OVER (PARTITION BY series_id ORDER BY day) AS change FROM lv),
kept AS (SELECT * FROM ch WHERE change >= 0),
ma AS (
  SELECT series_id, day, CASE WHEN count(change) OVER w = 7 THEN avg(change) OVER w END AS change_avg,
    row_number() OVER (PARTITION BY series_id ORDER BY day DESC) AS rn
  FROM kept WINDOW w AS (PARTITION BY series_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
rate AS (SELECT series_id, change_avg / 24.0 AS rate FROM ma WHERE rn = 1),
anc AS (
  SELECT series_id, ts AS last_ts, value AS last_value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC, value DESC NULLS LAST, poll_id DESC) AS rn
    FROM p) WHERE rn = 1),
fc AS (SELECT a.series_id, a.last_ts + s * INTERVAL 1 HOUR AS ts,
         CASE WHEN s = 0 THEN CAST(a.last_value AS DOUBLE) ELSE a.last_value + s * r.rate END AS forecast
       FROM anc a LEFT JOIN rate r USING (series_id), range(0, 720) t(s)),
act AS (SELECT series_id, ts, avg(value) AS actual FROM p GROUP BY 1, 2)
SELECT coalesce(act.series_id, fc.series_id) AS series_id, coalesce(act.ts, fc.ts) AS ts, act.actual, fc.forecast
FROM act FULL OUTER JOIN fc ON act.series_id = fc.series_id AND act.ts = fc.ts
