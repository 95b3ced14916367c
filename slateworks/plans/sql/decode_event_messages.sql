SELECT * EXCLUDE (arrived_at, payload, reason) FROM $inspected_messages WHERE reason IS NULL
