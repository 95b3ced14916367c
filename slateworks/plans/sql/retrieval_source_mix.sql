SELECT call_date, coalesce(retrieved_via, 'popularity') AS retrieved_via, count(*) AS served_items,
       count(*) / sum(count(*)) OVER (PARTITION BY call_date) AS share
FROM $served_entries
GROUP BY 1, 2
