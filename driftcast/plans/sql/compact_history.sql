WITH rows AS (
  SELECT series_id, ts, value,
         ts < CAST(CAST(max(ts) OVER (PARTITION BY series_id) AS DATE) - 60 AS TIMESTAMP) AS older
  FROM count_polls WHERE ts IS NOT NULL)
SELECT series_id, ts, CAST(value AS DOUBLE) AS value, CAST(1 AS BIGINT) AS source_rows FROM rows WHERE NOT older
UNION ALL
SELECT series_id, date_trunc('day', ts) AS ts, avg(value) AS value, count(*) AS source_rows
FROM rows WHERE older GROUP BY series_id, date_trunc('day', ts)
