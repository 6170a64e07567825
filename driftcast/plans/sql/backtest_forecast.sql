-- The target-time forecast recomputed from scratch at every midnight cutoff from 2017-04-01 to
-- 2017-06-30 using only rows before the cutoff, beside the first time at or after the cutoff the
-- target was reached, and the difference in hours.
WITH cuts AS (SELECT CAST(g AS TIMESTAMP) AS cutoff FROM generate_series(TIMESTAMP '2017-04-01', TIMESTAMP '2017-06-30', INTERVAL 1 DAY) t(g)),
p AS (SELECT c.cutoff, q.* FROM count_polls q JOIN cuts c ON q.ts < c.cutoff
      WHERE q.ts IS NOT NULL AND q.ts >= TIMESTAMP '2016-12-01 00:00:00'),
d AS (SELECT series_id, cutoff, CAST(ts AS DATE) AS day, avg(value) AS m FROM p GROUP BY 1, 2, 3),
rng AS (SELECT series_id, cutoff, min(day) AS a, max(day) AS b FROM d GROUP BY 1, 2),
cal AS (SELECT series_id, cutoff, CAST(g AS DATE) AS day FROM rng, generate_series(a, b, INTERVAL 1 DAY) t(g)),
dense AS (SELECT c.series_id, c.cutoff, c.day, d.m FROM cal c LEFT JOIN d USING (series_id, cutoff, day)),
nb AS (
  SELECT *,
    last_value(CASE WHEN m IS NOT NULL THEN day END IGNORE NULLS) OVER w0 AS d0,
    last_value(m IGNORE NULLS) OVER w0 AS v0,
    first_value(CASE WHEN m IS NOT NULL THEN day END IGNORE NULLS) OVER w1 AS d1,
    first_value(m IGNORE NULLS) OVER w1 AS v1
  FROM dense
  WINDOW w0 AS (PARTITION BY series_id, cutoff ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w1 AS (PARTITION BY series_id, cutoff ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
lv AS (
  SELECT series_id, cutoff, day,
    CASE WHEN m IS NOT NULL THEN m
         WHEN d0 IS NOT NULL AND d1 IS NOT NULL THEN v0 + (v1 - v0) * CAST(day - d0 AS DOUBLE) / CAST(d1 - d0 AS DOUBLE)
         WHEN d0 IS NOT NULL THEN v0 END AS level
  FROM nb),
ch AS (SELECT series_id, cutoff, day, level - lag(level) OVER (PARTITION BY series_id, cutoff ORDER BY day) AS change FROM lv),
kept AS (SELECT * FROM ch WHERE change >= 0),
ma AS (
  SELECT series_id, cutoff, day,
    CASE WHEN count(change) OVER w = 7 THEN avg(change) OVER w END AS change_avg,
    row_number() OVER (PARTITION BY series_id, cutoff ORDER BY day DESC) AS rn
  FROM kept WINDOW w AS (PARTITION BY series_id, cutoff ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
rate AS (SELECT series_id, cutoff, change_avg / 24.0 AS rate FROM ma WHERE rn = 1),
anc AS (
  SELECT series_id, cutoff, ts AS last_ts, value AS last_value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, cutoff ORDER BY ts DESC, value DESC NULLS LAST, poll_id DESC) AS rn
    FROM p) WHERE rn = 1),
j AS (
  SELECT t.series_id, c.cutoff, a.last_ts, a.last_value, t.target, r.rate
  FROM tracked_series t CROSS JOIN cuts c LEFT JOIN anc a ON a.series_id = t.series_id AND a.cutoff = c.cutoff
  LEFT JOIN rate r ON r.series_id = t.series_id AND r.cutoff = c.cutoff),
hit AS (
  SELECT j.series_id, j.cutoff, min(s) AS h FROM j, range(1, 720) r(s)
  WHERE j.rate IS NOT NULL AND j.last_value IS NOT NULL AND j.last_value + s * j.rate >= j.target - 1e-6
  GROUP BY 1, 2),
reached AS (
  SELECT q.series_id, c.cutoff, min(q.ts) AS reached_ts
  FROM count_polls q JOIN tracked_series t USING (series_id) JOIN cuts c ON q.ts >= c.cutoff
  WHERE q.value >= t.target GROUP BY 1, 2),
pred AS (
  SELECT j.series_id, j.cutoff,
    CASE WHEN j.last_value >= j.target THEN j.last_ts
         WHEN j.last_value IS NULL OR j.rate IS NULL THEN NULL
         WHEN hit.h IS NOT NULL THEN j.last_ts + hit.h * INTERVAL 1 HOUR END AS predicted_ts,
    CASE WHEN j.last_value >= j.target THEN 'already_reached'
         WHEN j.last_value IS NULL OR j.rate IS NULL THEN 'insufficient_history'
         WHEN hit.h IS NOT NULL THEN 'predicted'
         ELSE 'beyond_horizon' END AS status
  FROM j LEFT JOIN hit ON hit.series_id = j.series_id AND hit.cutoff = j.cutoff)
SELECT pred.series_id, pred.cutoff, pred.predicted_ts, pred.status, reached.reached_ts,
  (epoch_us(pred.predicted_ts) - epoch_us(reached.reached_ts)) / 3600e6 AS error_hours
FROM pred LEFT JOIN reached ON reached.series_id = pred.series_id AND reached.cutoff = pred.cutoff
