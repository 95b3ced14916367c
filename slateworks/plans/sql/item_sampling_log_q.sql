SELECT item_id, count(*) AS positives, ln(count(*) / sum(count(*)) OVER ()) AS log_q
FROM $labelled
WHERE split = 'train' AND label = 1
GROUP BY item_id
