-- Snapshot rows observed at or after 2016-12-01.
SELECT * FROM count_polls WHERE ts >= TIMESTAMP '2016-12-01 00:00:00'
