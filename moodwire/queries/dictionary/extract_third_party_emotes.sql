SELECT * FROM catalogue_entries WHERE provider = 'third_party'
