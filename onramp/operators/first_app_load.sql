-- One row per loading user with the attributes of the earliest load.
WITH ranked AS (
    SELECT initiator_id, device_type, event,
           row_number() OVER (PARTITION BY initiator_id ORDER BY time ASC NULLS LAST, device_type ASC NULLS LAST, event ASC NULLS LAST) AS rn,
           min(time) OVER (PARTITION BY initiator_id) AS first_time
    FROM app_loaded
)
SELECT initiator_id, first_time AS time, device_type, event FROM ranked WHERE rn = 1
