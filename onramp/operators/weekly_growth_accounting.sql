-- Per week: active users, the new, retained and returned ones among them, and those lost since the week before.
WITH a AS (
    SELECT DISTINCT initiator_id, CAST(date_trunc('week', CAST(timezone('UTC', time) AS DATE)) AS DATE) AS w
    FROM app_loaded WHERE initiator_id IS NOT NULL AND time IS NOT NULL
),
first_week AS (SELECT initiator_id, min(w) AS f FROM a GROUP BY initiator_id),
weeks AS (
    SELECT w FROM a UNION SELECT CAST(w + INTERVAL 7 DAY AS DATE) FROM a WHERE w < (SELECT max(w) FROM a)
),
here AS (
    SELECT a.w, count(*) AS active, count(*) FILTER (WHERE f = a.w) AS new_users, count(p.w) AS retained
    FROM a JOIN first_week USING (initiator_id)
    LEFT JOIN a p ON p.initiator_id = a.initiator_id AND p.w = a.w - INTERVAL 7 DAY
    GROUP BY a.w
)
SELECT weeks.w AS week_monday, coalesce(h.active, 0) AS active, coalesce(h.new_users, 0) AS new_users,
       coalesce(h.retained, 0) AS retained, coalesce(h.active - h.new_users - h.retained, 0) AS returned,
       coalesce(b.active, 0) - coalesce(h.retained, 0) AS lost
FROM weeks LEFT JOIN here h ON h.w = weeks.w LEFT JOIN here b ON b.w = weeks.w - INTERVAL 7 DAY
