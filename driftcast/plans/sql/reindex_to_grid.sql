-- Trailing 60-day minute means on a dense minute grid from each series' first to last kept minute.
WITH kept AS (SELECT q.* FROM count_polls q JOIN (SELECT series_id, max(ts) AS l FROM count_polls GROUP BY 1) m USING (series_id)
              WHERE q.ts >= m.l - INTERVAL 60 DAY),
mins AS (SELECT series_id, date_trunc('minute', ts) AS minute, avg(value) AS mean_value FROM kept GROUP BY 1, 2),
rng AS (SELECT series_id, min(minute) AS a, max(minute) AS b FROM mins GROUP BY 1),
grid AS (SELECT series_id, g AS minute FROM rng, generate_series(a, b, INTERVAL 1 MINUTE) t(g))
SELECT grid.series_id, grid.minute, mins.mean_value FROM grid LEFT JOIN mins USING (series_id, minute)
