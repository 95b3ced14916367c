SELECT partition_id, msg_offset, payload, reason FROM $inspected_messages WHERE reason IS NOT NULL
