-- Row counts per stage.
SELECT 'user_registration' AS stage, count(*) AS rows FROM user_registration
UNION ALL SELECT 'app_loaded', count(*) FROM app_loaded
UNION ALL SELECT 'user_conversions', count(DISTINCT initiator_id) + max(CASE WHEN initiator_id IS NULL THEN 1 ELSE 0 END) FROM user_registration
