-- Every stored row of the id with most app loads.
WITH t AS (
    SELECT 'user_registration' AS table_name, event, time, initiator_id, channel, CAST(NULL AS VARCHAR) AS device_type, derived_tstamp_day FROM user_registration
    UNION ALL
    SELECT 'app_loaded', event, time, initiator_id, CAST(NULL AS VARCHAR), device_type, derived_tstamp_day FROM app_loaded
),
top AS (
    SELECT initiator_id FROM app_loaded WHERE initiator_id IS NOT NULL
    GROUP BY initiator_id ORDER BY count(*) DESC, initiator_id ASC LIMIT 1
)
SELECT t.* FROM t WHERE t.initiator_id = (SELECT initiator_id FROM top)
