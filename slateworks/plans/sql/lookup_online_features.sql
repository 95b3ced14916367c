WITH running AS MATERIALIZED $online_feature_store, whole_log AS (FROM event_log), snapshots AS (
    SELECT *, $as_of + to_hours(72) AS expires_at FROM $hourly_user_features
    UNION ALL
    SELECT *, $as_of + to_hours(48) FROM (
        WITH event_log AS (SELECT * REPLACE (ts + to_hours(24) AS ts) FROM whole_log) FROM $hourly_user_features
    )
), newest AS (
    SELECT user_id, expires_at, CAST(COLUMNS(* EXCLUDE (user_id, expires_at)) AS DOUBLE) FROM snapshots
    QUALIFY expires_at = max(expires_at) OVER (PARTITION BY user_id)
), wanted AS (
    SELECT request_id, user_id, kind,
           if(kind = 'batch', 'f:b:u:' || user_id, 'f:u:' || user_id || ':' || kind) AS store_key
    FROM rec_requests, (VALUES ('stats'), ('cat'), ('recent'), ('batch')) AS kinds (kind)
    WHERE user_id IS NOT NULL
), stored AS (
    SELECT 'f:b:u:' || user_id AS store_key, field, NULL AS text_value, number_value, expires_at
    FROM (UNPIVOT newest ON COLUMNS(* EXCLUDE (user_id, expires_at)) INTO NAME field VALUE number_value)
    UNION ALL
    SELECT own.store_key, own.field,
           if(kind = 'recent' OR (kind = 'stats' AND own.field = 'last_seen_ts'), own.field_value, NULL) AS text_value,
           CAST(if(text_value IS NULL, own.field_value, NULL) AS DOUBLE),
           CAST(seen.field_value AS TIMESTAMPTZ) + to_hours(720)
    FROM (SELECT DISTINCT user_id, kind, store_key FROM wanted) JOIN running AS own USING (store_key)
    JOIN running AS seen ON seen.store_key = 'f:u:' || user_id || ':stats' AND seen.field = 'last_seen_ts'
    WHERE kind <> 'recent' OR TRY_CAST(own.field AS INT) < 20
)
SELECT request_id, store_key, coalesce(field, '') AS field, stored.field IS NOT NULL AS found, text_value, number_value,
       expires_at
FROM wanted LEFT JOIN stored USING (store_key)
