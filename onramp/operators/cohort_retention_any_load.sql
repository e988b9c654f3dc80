-- Weekly retention: distinct loading users per cohort week and lag.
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
cohort AS (SELECT initiator_id, CAST(date_trunc('week', CAST(timezone('UTC', rt) AS DATE)) AS DATE) AS cohort_monday FROM users WHERE initiator_id IS NOT NULL AND rt IS NOT NULL),
sizes AS (SELECT cohort_monday, count(*) AS cohort_users FROM cohort GROUP BY cohort_monday),
lagged AS (
    SELECT DISTINCT c.cohort_monday, c.initiator_id,
           CAST(date_diff('day', c.cohort_monday, CAST(date_trunc('week', CAST(timezone('UTC', a.time) AS DATE)) AS DATE)) // 7 AS INTEGER) AS week_lag
    FROM cohort c JOIN app_loaded a ON a.initiator_id = c.initiator_id WHERE a.time IS NOT NULL
)
SELECT l.cohort_monday, l.week_lag, s.cohort_users, count(*) AS active_users,
       CAST(count(*) AS DOUBLE) / s.cohort_users AS retention
FROM lagged l JOIN sizes s USING (cohort_monday)
WHERE l.week_lag >= 0
GROUP BY l.cohort_monday, l.week_lag, s.cohort_users
