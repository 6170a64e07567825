-- Each snapshot row's verdict: null_ts, null_value, unknown_series, repeat or ok.
SELECT p.poll_id, p.series_id,
  CASE WHEN p.ts IS NULL THEN 'null_ts' WHEN p.value IS NULL THEN 'null_value'
       WHEN t.series_id IS NULL THEN 'unknown_series'
       WHEN p.poll_id <> min(p.poll_id) OVER (PARTITION BY p.series_id, p.ts, p.value, p.origin) THEN 'repeat'
       ELSE 'ok' END AS reason
FROM count_polls p LEFT JOIN tracked_series t USING (series_id)
