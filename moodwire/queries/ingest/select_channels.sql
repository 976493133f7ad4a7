SELECT * FROM message_history SEMI JOIN watched_channels USING (channel)
