SELECT score_id, message_id, sentiment::FLOAT AS sentiment, emotion FROM unpacked_scores
