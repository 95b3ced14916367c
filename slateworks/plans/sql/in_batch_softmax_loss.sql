WITH members AS (
    SELECT item_id, vector, CAST(embedding AS DOUBLE[]) AS item_vector, log_q,
           row_number() OVER (ORDER BY ts, event_id) - 1 AS place, place // 512 AS batch_no
    FROM $embedded_clicks JOIN $item_sampling_log_q USING (item_id) JOIN item_vectors USING (item_id)
    WHERE split = 'train'
), logits AS (
    SELECT batch_no, asker.place, asker.place = offer.place AS is_own,
           list_dot_product(asker.vector, offer.item_vector) / 0.1 - offer.log_q AS logit,
           logit - max(logit) OVER (PARTITION BY asker.place) AS shifted
    FROM members AS asker JOIN members AS offer USING (batch_no)
    WHERE is_own OR asker.item_id != offer.item_id
), losses AS (
    SELECT batch_no, ln(sum(exp(shifted))) - max(shifted) FILTER (is_own) AS loss FROM logits GROUP BY batch_no, place
)
SELECT batch_no, count(*) AS batch_rows, avg(loss) AS mean_loss FROM losses GROUP BY batch_no
