-- Per user: app loads, sessions with gaps of up to 30 minutes, and the longest session in minutes.
WITH l AS (
    SELECT initiator_id, epoch_us(time) AS t, lag(epoch_us(time)) OVER (PARTITION BY initiator_id ORDER BY time) AS before
    FROM app_loaded WHERE initiator_id IS NOT NULL AND time IS NOT NULL
),
n AS (
    SELECT initiator_id, t,
           sum(CASE WHEN before IS NULL OR t - before > 1800000000 THEN 1 ELSE 0 END) OVER (PARTITION BY initiator_id ORDER BY t) AS session
    FROM l
),
s AS (SELECT initiator_id, session, count(*) AS loads, max(t) - min(t) AS length FROM n GROUP BY ALL)
SELECT initiator_id, CAST(sum(loads) AS BIGINT) AS loads, count(*) AS sessions, max(length) / 60000000.0 AS longest_minutes
FROM s GROUP BY initiator_id
