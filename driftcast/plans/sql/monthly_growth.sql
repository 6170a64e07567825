-- Per series and month with data: closing count, growth since the previous month with data and
-- whole months between the two.
WITH p AS (SELECT * FROM count_polls WHERE ts IS NOT NULL AND value IS NOT NULL),
m AS (SELECT series_id, CAST(date_trunc('month', ts) AS DATE) AS month_first,
        arg_max(value, (ts, value, poll_id)) AS end_value FROM p GROUP BY 1, 2)
SELECT series_id, month_first, CAST(last_day(month_first) AS DATE) AS month_last, end_value,
  end_value - lag(end_value) OVER w AS growth,
  CAST(date_diff('month', lag(month_first) OVER w, month_first) AS INTEGER) AS months_since
FROM m WINDOW w AS (PARTITION BY series_id ORDER BY month_first)
