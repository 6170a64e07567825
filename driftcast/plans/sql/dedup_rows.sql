-- Registry rows without repeats on (series_id, name), NULL equal to NULL: the smallest entry_id.
SELECT entry_id, updated, series_id, name, published FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, name ORDER BY entry_id) AS rn FROM registry_entries)
WHERE rn = 1
