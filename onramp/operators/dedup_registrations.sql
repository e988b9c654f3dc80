-- One row per registering user with the attributes of the earliest row.
WITH ranked AS (
    SELECT initiator_id, channel, event,
           row_number() OVER (PARTITION BY initiator_id ORDER BY time ASC NULLS LAST, channel ASC NULLS LAST, event ASC NULLS LAST) AS rn,
           min(time) OVER (PARTITION BY initiator_id) AS first_time
    FROM user_registration
)
SELECT initiator_id, first_time AS time, channel, event FROM ranked WHERE rn = 1
