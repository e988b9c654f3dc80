-- Kaplan-Meier curve of days to first load, no-load users censored.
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
e AS (SELECT max(time) AS end_time FROM app_loaded),
d AS (
    SELECT greatest(CAST(floor((epoch_us(coalesce(u."at", e.end_time)) - epoch_us(u.rt)) / 86400000000.0) AS BIGINT), 0) AS duration,
           u."at" IS NOT NULL AS observed
    FROM users u, e
    WHERE u.initiator_id IS NOT NULL AND u.rt IS NOT NULL AND u.rt <= e.end_time
),
days AS (SELECT range AS day FROM range(0, (SELECT max(duration) FROM d) + 1)),
k AS (
    SELECT days.day,
           (SELECT count(*) FROM d WHERE d.duration >= days.day) AS at_risk,
           (SELECT count(*) FROM d WHERE d.duration = days.day AND d.observed) AS events
    FROM days
)
SELECT CAST(day AS INTEGER) AS day, at_risk, events,
       exp(sum(ln(CASE WHEN 1 - events / at_risk > 0 THEN 1 - events / at_risk END)) OVER (ORDER BY day))
         * CASE WHEN count(*) FILTER (WHERE 1 - events / at_risk <= 0) OVER (ORDER BY day) > 0 THEN 0 ELSE 1 END AS survival
FROM k
