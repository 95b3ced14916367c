SELECT event_id, ts, label, model_score FROM $score_training_impressions
