SELECT 'two_tower_only' AS mode, * FROM (WITH pools AS $routed_pools FROM $list_health)
UNION ALL
SELECT 'blended', * FROM (WITH pools AS $blended_pools FROM $list_health)
UNION ALL
SELECT 'popularity_only', * FROM (WITH pools AS $popular_pools FROM $list_health)
