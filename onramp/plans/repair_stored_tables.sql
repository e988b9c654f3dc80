-- Each distinct event of both stored tables once, under its UTC day.
SELECT DISTINCT 'user_registration' AS table_name, event, time, initiator_id, channel, CAST(NULL AS VARCHAR) AS device_type,
       strftime(CAST(timezone('UTC', time) AS DATE), '%Y-%m-%d') AS derived_tstamp_day
FROM user_registration
UNION ALL
SELECT DISTINCT 'app_loaded', event, time, initiator_id, CAST(NULL AS VARCHAR), device_type,
       strftime(CAST(timezone('UTC', time) AS DATE), '%Y-%m-%d')
FROM app_loaded
