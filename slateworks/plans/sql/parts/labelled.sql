-- The impressions that can be trained on, with their label and their side of the split.
SELECT *, if(event_id IN (SELECT impression_id FROM event_log WHERE event_type = 'click'), 1, 0) AS label,
       if(row_number() OVER (ORDER BY ts, event_id) <= count(*) OVER () * 4 // 5, 'train', 'valid') AS split
FROM event_log
WHERE event_type = 'impression' AND impression_id IS NOT NULL
