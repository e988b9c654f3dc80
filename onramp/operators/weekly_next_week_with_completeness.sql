-- The next-week weekly summary with a flag for cohorts whose following week has passed.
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
e AS (SELECT max(time) AS end_time FROM (SELECT time FROM user_registration UNION ALL SELECT time FROM app_loaded)
      WHERE time <= (SELECT max(delivered_at) FROM event_files)),
s AS (
    SELECT (CAST(year(CAST(timezone('UTC', rt) AS DATE)) AS VARCHAR) || '-' || lpad(CAST(weekofyear(CAST(timezone('UTC', rt) AS DATE)) AS VARCHAR), 2, '0')) AS registration_week,
           count(initiator_id) AS total_registered,
           count(*) FILTER (WHERE week_diff = 1) AS total_converted,
           CAST(round(CAST(count(*) FILTER (WHERE week_diff = 1) AS DOUBLE) / nullif(count(initiator_id), 0) * 100) AS INTEGER) AS conversion_rate,
           max(CAST(date_trunc('week', CAST(timezone('UTC', rt) AS DATE)) AS DATE)) AS last_monday
    FROM users GROUP BY ALL
)
SELECT registration_week, total_registered, total_converted, conversion_rate,
       coalesce(last_monday + INTERVAL 14 DAY <= CAST(timezone('UTC', e.end_time) AS DATE), false) AS next_week_ended
FROM s, e
ORDER BY registration_week ASC NULLS FIRST
