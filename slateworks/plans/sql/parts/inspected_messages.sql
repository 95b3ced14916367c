-- Each distinct message with its typed fields, and the reason if it is malformed.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM (SELECT DISTINCT * FROM event_messages)
), typed AS (
    SELECT partition_id, msg_offset, arrived_at, payload, body,
           body ->> 'event_id' AS event_id, body ->> 'event_type' AS event_type, body ->> 'user_id' AS user_id,
           body ->> 'item_id' AS item_id, body ->> 'session_id' AS session_id, body ->> 'surface' AS surface,
           body ->> 'device' AS device,
           TRY_CAST(regexp_extract(body ->> 'position', '^[+-]?\d+$') AS SMALLINT) AS position,
           CASE body ->> 'is_new_user' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_new_user,
           body ->> 'category' AS category,
           TRY_CAST(regexp_extract(body ->> 'price_tier', '^[+-]?\d+$') AS SMALLINT) AS price_tier,
           TRY_CAST(if(json_exists(body, 'value'), body ->> 'value', '0') AS DECIMAL(10, 2)) AS value,
           body ->> 'impression_id' AS impression_id,
           TRY_CAST(regexp_extract(body ->> 'ts', '^\d{4}-\d\d-\d\dT\d\d:\d\d.*') AS TIMESTAMPTZ) AS ts
    FROM objects
)
SELECT * EXCLUDE (body),
       CASE WHEN body IS NULL THEN 'not_json_object'
            WHEN list_count([event_id, event_type, user_id, item_id, session_id, surface, device, category,
                             body ->> 'position', body ->> 'is_new_user', body ->> 'price_tier', body ->> 'ts']) < 12
                THEN 'missing_field'
            WHEN position IS NULL OR is_new_user IS NULL OR price_tier IS NULL OR value IS NULL OR ts IS NULL
                THEN 'bad_value'
       END AS reason
FROM typed
