-- Stored rows whose day label is not the UTC date of their time.
WITH t AS (
    SELECT 'user_registration' AS table_name, event, time, initiator_id, channel, CAST(NULL AS VARCHAR) AS device_type, derived_tstamp_day FROM user_registration
    UNION ALL
    SELECT 'app_loaded', event, time, initiator_id, CAST(NULL AS VARCHAR), device_type, derived_tstamp_day FROM app_loaded
)
SELECT table_name, derived_tstamp_day, strftime(CAST(timezone('UTC', time) AS DATE), '%Y-%m-%d') AS utc_day, count(*) AS rows
FROM t
WHERE time IS NOT NULL AND derived_tstamp_day IS NOT NULL AND derived_tstamp_day <> strftime(CAST(timezone('UTC', time) AS DATE), '%Y-%m-%d')
GROUP BY ALL
