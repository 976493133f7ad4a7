SELECT * FROM channel_pairs
