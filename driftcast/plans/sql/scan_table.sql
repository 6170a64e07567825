-- Registry columns the merge needs.
SELECT series_id, name, published FROM registry_entries
