-- Observed counts blanked below the series' target.
SELECT p.poll_id, p.series_id, p.ts, p.value, t.target, CASE WHEN p.value >= t.target THEN p.value END AS masked
FROM count_polls p LEFT JOIN tracked_series t USING (series_id)
