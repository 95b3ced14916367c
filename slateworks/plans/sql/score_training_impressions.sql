SELECT event_id, ts, session_id, position, label, model_score, heuristic_score FROM $scored_examples
