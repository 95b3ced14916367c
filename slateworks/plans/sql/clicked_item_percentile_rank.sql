SELECT count(percentile) AS ranked_clicks, count(*) - count(percentile) AS unranked_clicks,
       avg(percentile) AS mean_percentile, median(percentile) AS median_percentile
FROM (SELECT (list_position(best, item_id) - 1) / len(best) AS percentile FROM $held_out_orders)
