-- Snapshot rows with both ts and value present.
SELECT * FROM count_polls WHERE ts IS NOT NULL AND value IS NOT NULL
