-- Time and value of each series' last row (ts, then value with NULL first, then poll_id), and its row count.
SELECT series_id, last_ts, last_value, n_rows FROM (
  SELECT series_id, ts AS last_ts, value AS last_value, count(*) OVER (PARTITION BY series_id) AS n_rows,
    row_number() OVER (PARTITION BY series_id ORDER BY ts DESC, value DESC NULLS LAST, poll_id DESC) AS rn
  FROM count_polls WHERE ts IS NOT NULL) WHERE rn = 1
