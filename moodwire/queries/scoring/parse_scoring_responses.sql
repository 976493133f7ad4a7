SELECT response_id, message_id,
    if(score_error IS NULL, sentiment, NULL)::FLOAT AS sentiment,
    if(score_error IS NULL, emotion, NULL) AS emotion,
    score_error
FROM model_replies
