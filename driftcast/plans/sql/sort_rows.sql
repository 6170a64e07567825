-- Position of each snapshot row in (series_id asc, ts desc, value asc), NULLs last, ties by poll_id.
SELECT poll_id, row_number() OVER (ORDER BY series_id ASC NULLS LAST, ts DESC NULLS LAST, value ASC NULLS LAST, poll_id) - 1 AS ordinal
FROM count_polls
