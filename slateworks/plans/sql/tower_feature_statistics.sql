SELECT if(feature LIKE '%user%', 'user', 'item') AS tower, feature, avg(amount) AS mean,
       if(min(amount) = max(amount), 1, stddev_samp(amount)) AS deviation
FROM $tower_features JOIN $labelled USING (event_id, ts)
WHERE split = 'train'
GROUP BY feature
