SELECT * FROM $ranking_training_set WHERE ts > $as_of - to_hours(168)
