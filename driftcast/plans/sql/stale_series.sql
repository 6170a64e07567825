-- Tracked series whose latest observation lags the newest of any series by more than 48 hours.
WITH g AS (SELECT max(ts) AS g FROM count_polls),
l AS (SELECT series_id, max(ts) AS last_ts FROM count_polls GROUP BY 1)
SELECT t.series_id, l.last_ts, (epoch_us(g.g) - epoch_us(l.last_ts)) / 3600e6 AS hours_behind,
  CASE WHEN l.last_ts IS NULL THEN true ELSE (epoch_us(g.g) - epoch_us(l.last_ts)) / 3600e6 > 48 END AS stale
FROM tracked_series t LEFT JOIN l USING (series_id), g
