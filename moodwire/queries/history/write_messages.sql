SELECT * FROM message_history
