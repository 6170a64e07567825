-- Trailing minute means beside a daily ramp from the latest mean to the target.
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
         WHEN d0 IS NOT NULL AND d1 IS NOT NULL
           THEN v0 + (v1 - v0) * CAST(day - d0 AS DOUBLE) / CAST(d1 - d0 AS DOUBLE)
         WHEN d0 IS NOT NULL THEN v0 END AS level
  FROM nb),
ch AS (SELECT series_id, day, level - lag(level) OVER (PARTITION BY series_id ORDER BY day) AS change FROM lv),
kept AS (SELECT * FROM ch WHERE change >= 0),
ma AS (
  SELECT series_id, day,
    CASE WHEN count(change) OVER w = 7 THEN avg(change) OVER w END AS change_avg,
    row_number() OVER (PARTITION BY series_id ORDER BY day DESC) AS rn
  FROM kept WINDOW w AS (PARTITION BY series_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
rate AS (SELECT series_id, change_avg / 24.0 AS rate FROM ma WHERE rn = 1),
anc AS (
  SELECT series_id, ts AS last_ts, value AS last_value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC, value DESC NULLS LAST, poll_id DESC) AS rn
    FROM p) WHERE rn = 1),
j AS (
  SELECT t.series_id, a.last_ts, a.last_value, t.target, r.rate
  FROM tracked_series t LEFT JOIN anc a USING (series_id) LEFT JOIN rate r USING (series_id)),
hit AS (
  SELECT j.series_id, min(s) AS h FROM j, range(1, 720) r(s)
  WHERE j.rate IS NOT NULL AND j.last_value IS NOT NULL AND j.last_value + s * j.rate >= j.target - 1e-6
  GROUP BY 1),
ttt AS (
SELECT j.series_id, j.last_ts, j.last_value, j.target, j.rate,
  CASE WHEN j.last_value >= j.target THEN j.last_ts
       WHEN j.last_value IS NULL OR j.rate IS NULL THEN NULL
       WHEN hit.h IS NOT NULL THEN j.last_ts + hit.h * INTERVAL 1 HOUR END AS predicted_ts,
  CASE WHEN j.last_value >= j.target THEN 'already_reached'
       WHEN j.last_value IS NULL OR j.rate IS NULL THEN 'insufficient_history'
       WHEN hit.h IS NOT NULL THEN 'predicted'
       ELSE 'beyond_horizon' END AS status
FROM j LEFT JOIN hit USING (series_id))
, recent AS (SELECT q.* FROM count_polls q JOIN (SELECT series_id, max(ts) AS l FROM count_polls GROUP BY 1) m USING (series_id)
             WHERE q.ts >= m.l - INTERVAL 60 DAY),
mins AS (SELECT series_id, date_trunc('minute', ts) AS minute, avg(value) AS mean_value FROM recent GROUP BY 1, 2),
head AS (SELECT series_id, minute AS m0, mean_value AS a FROM (
           SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY minute DESC) AS rn FROM mins) WHERE rn = 1),
hd AS (SELECT h.series_id, h.m0, h.a, t.target, t.predicted_ts,
         CAST(floor((epoch_us(t.predicted_ts) - epoch_us(h.m0)) / 86400e6) AS INTEGER) AS span_days
       FROM head h JOIN ttt t USING (series_id) WHERE t.predicted_ts IS NOT NULL AND h.a IS NOT NULL),
ramp AS (SELECT series_id, m0, CAST(k AS INTEGER) AS i, CASE WHEN span_days = 0 THEN a ELSE a + k * (target - a) / span_days END AS value
         FROM hd, range(0, span_days + 1) r(k)),
act AS (SELECT series_id, minute AS ts, mean_value AS actual FROM mins WHERE mean_value IS NOT NULL),
fut AS (SELECT series_id, m0 + i * INTERVAL 1 DAY AS ts, value AS forecast FROM ramp)
SELECT coalesce(act.series_id, fut.series_id) AS series_id, coalesce(act.ts, fut.ts) AS ts, act.actual, fut.forecast
FROM act FULL OUTER JOIN fut ON act.series_id = fut.series_id AND act.ts = fut.ts
