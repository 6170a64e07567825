-- Change of each observation from the previous one of its series in (ts, value NULL first, poll_id) order.
SELECT poll_id, series_id, ts, value,
  value - lag(value) OVER (PARTITION BY series_id ORDER BY ts, value NULLS FIRST, poll_id) AS change
FROM count_polls WHERE ts IS NOT NULL
