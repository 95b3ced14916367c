SELECT item_id, times_served, CAST(row_number() OVER (ORDER BY times_served DESC, item_id) AS INT) AS rank
FROM $stream_served_counts
QUALIFY rank <= 15
