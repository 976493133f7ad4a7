SELECT * FROM catalogue_entries
