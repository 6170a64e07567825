-- Observations per series in (ts, value NULL first, poll_id) order with 0-based positions.
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts, value NULLS FIRST, poll_id) - 1 AS ord, ts, value
FROM count_polls WHERE ts IS NOT NULL
