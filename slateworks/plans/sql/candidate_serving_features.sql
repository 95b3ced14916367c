WITH pools AS $routed_pools
SELECT request_id, candidates.* EXCLUDE (user_id, cold_start)
FROM $request_user_context JOIN $pool_features AS candidates USING (user_id)
