-- Mean observed count per series and minute holding observations.
SELECT series_id, date_trunc('minute', ts) AS minute, avg(value) AS mean_value, count(*) AS n_rows
FROM count_polls WHERE ts IS NOT NULL GROUP BY 1, 2
