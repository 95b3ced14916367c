-- Each event of the topic, as its first valid message had it.
SELECT * EXCLUDE (partition_id, msg_offset, arrived_at, payload, reason)
FROM $inspected_messages
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id, ts ORDER BY arrived_at, partition_id, msg_offset) = 1
