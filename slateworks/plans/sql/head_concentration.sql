WITH items AS (
    SELECT count(*) AS shown, row_number() OVER (ORDER BY count(*) DESC) <= ceil(count(*) OVER () / 4) AS in_head
    FROM event_log WHERE event_type = 'impression' GROUP BY item_id
)
SELECT count(*) AS shown_items, count(*) FILTER (in_head) AS head_items,
       CAST(coalesce(sum(shown) FILTER (in_head), 0) AS BIGINT) AS head_impressions,
       CAST(coalesce(sum(shown), 0) AS BIGINT) AS total_impressions,
       head_impressions / greatest(total_impressions, 1) AS head_share
FROM items
