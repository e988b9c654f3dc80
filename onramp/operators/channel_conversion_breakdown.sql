-- Per channel: share and ever, same-week and next-week rates.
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
)
SELECT channel, count(*) AS users,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share,
       CAST(count("at") AS DOUBLE) / count(*) AS ever_rate,
       CAST(count(*) FILTER (WHERE week_diff = 0) AS DOUBLE) / count(*) AS same_week_rate,
       CAST(count(*) FILTER (WHERE week_diff = 1) AS DOUBLE) / count(*) AS next_week_rate
FROM users GROUP BY channel
