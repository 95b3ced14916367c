WITH history AS (FROM event_log)
SELECT *, list_transform(list_sort(map_entries(taste)), lambda entry: entry.key || '=' || entry.value) AS taste_texts
FROM $user_state
