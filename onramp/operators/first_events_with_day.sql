-- Each user's first registration and first load with that row's attribute and day.
WITH r AS (
    SELECT 'user_registration' AS table_name, initiator_id, time, channel AS attribute, derived_tstamp_day FROM user_registration
    UNION ALL
    SELECT 'app_loaded', initiator_id, time, device_type, derived_tstamp_day FROM app_loaded
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, initiator_id
                                 ORDER BY time ASC NULLS LAST, attribute ASC NULLS LAST, derived_tstamp_day ASC NULLS LAST) AS rn,
           min(time) OVER (PARTITION BY table_name, initiator_id) AS first_time
    FROM r
)
SELECT table_name, initiator_id, first_time AS time, attribute, derived_tstamp_day FROM ranked WHERE rn = 1
