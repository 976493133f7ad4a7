SELECT * FROM catalogue_entries WHERE provider IN ('channel', 'global')
