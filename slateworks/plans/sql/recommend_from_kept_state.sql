SELECT * FROM $recommend_for_requests
