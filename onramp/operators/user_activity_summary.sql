-- One profile row per known user.
WITH r AS (
    SELECT initiator_id, count(*) AS registrations, min(time) AS first_registration
    FROM user_registration WHERE initiator_id IS NOT NULL GROUP BY initiator_id
),
l AS (
    SELECT initiator_id, count(*) AS loads, min(time) AS first_load, max(time) AS last_load,
           count(DISTINCT CAST(timezone('UTC', time) AS DATE)) AS active_days, count(DISTINCT device_type) AS devices
    FROM app_loaded WHERE initiator_id IS NOT NULL GROUP BY initiator_id
)
SELECT coalesce(r.initiator_id, l.initiator_id) AS initiator_id,
       coalesce(registrations, 0) AS registrations, coalesce(loads, 0) AS loads,
       first_registration, first_load, last_load,
       coalesce(active_days, 0) AS active_days, coalesce(devices, 0) AS devices
FROM r FULL OUTER JOIN l ON r.initiator_id = l.initiator_id
