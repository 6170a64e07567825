-- Non-NULL registry names stored more than once within a series.
SELECT series_id, name, count(*) AS copies, min(entry_id) AS first_entry_id
FROM registry_entries WHERE name IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
