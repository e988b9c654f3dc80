-- Rows and distinct users per table and stored day label.
WITH t AS (
    SELECT 'user_registration' AS table_name, event, time, initiator_id, channel, CAST(NULL AS VARCHAR) AS device_type, derived_tstamp_day FROM user_registration
    UNION ALL
    SELECT 'app_loaded', event, time, initiator_id, CAST(NULL AS VARCHAR), device_type, derived_tstamp_day FROM app_loaded
)
SELECT table_name, derived_tstamp_day, count(*) AS rows, count(DISTINCT initiator_id) AS users
FROM t GROUP BY table_name, derived_tstamp_day
