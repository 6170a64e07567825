-- Each series' rows within 60 days of its own latest observation.
SELECT p.* FROM count_polls p JOIN (SELECT series_id, max(ts) AS l FROM count_polls GROUP BY 1) m USING (series_id)
WHERE p.ts >= m.l - INTERVAL 60 DAY
