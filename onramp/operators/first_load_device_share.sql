-- Per cohort, users by device of their first load.
WITH first_reg AS (
    SELECT initiator_id, channel,
           row_number() OVER (PARTITION BY initiator_id ORDER BY time ASC NULLS LAST, channel ASC NULLS LAST) AS rn
    FROM user_registration
),
reg AS (
    SELECT initiator_id, min(time) AS rt FROM user_registration GROUP BY initiator_id
),
first_load AS (
    SELECT initiator_id, min(time) AS at_time
    FROM app_loaded WHERE initiator_id IS NOT NULL GROUP BY initiator_id
),
users AS (
    SELECT reg.initiator_id, first_reg.channel, reg.rt, first_load.at_time AS "at",
           CAST(date_diff('day', CAST(date_trunc('week', CAST(timezone('UTC', reg.rt) AS DATE)) AS DATE), CAST(date_trunc('week', CAST(timezone('UTC', first_load.at_time) AS DATE)) AS DATE)) // 7 AS INTEGER) AS week_diff
    FROM reg
    JOIN first_reg ON reg.initiator_id IS NOT DISTINCT FROM first_reg.initiator_id AND first_reg.rn = 1
    LEFT JOIN first_load ON reg.initiator_id = first_load.initiator_id
),
dev AS (
    SELECT initiator_id, device_type,
           row_number() OVER (PARTITION BY initiator_id ORDER BY time ASC NULLS LAST, device_type ASC NULLS LAST) AS rn
    FROM app_loaded WHERE initiator_id IS NOT NULL AND time IS NOT NULL
),
c AS (
    SELECT (CAST(year(CAST(timezone('UTC', u.rt) AS DATE)) AS VARCHAR) || '-' || lpad(CAST(weekofyear(CAST(timezone('UTC', u.rt) AS DATE)) AS VARCHAR), 2, '0')) AS registration_week, d.device_type, count(*) AS users
    FROM users u JOIN dev d ON u.initiator_id = d.initiator_id AND d.rn = 1
    GROUP BY ALL
)
SELECT registration_week, device_type, users,
       CAST(users AS DOUBLE) / sum(users) OVER (PARTITION BY registration_week) AS share
FROM c
