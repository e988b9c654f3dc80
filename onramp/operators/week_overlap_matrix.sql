-- Users active in both of two weeks, by pairing each user's weeks.
WITH weeks AS (
    SELECT DISTINCT initiator_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS monday
    FROM app_loaded WHERE initiator_id IS NOT NULL AND time IS NOT NULL
)
SELECT a.monday AS first_monday, b.monday AS second_monday, count(*) AS both_users
FROM weeks a JOIN weeks b ON a.initiator_id = b.initiator_id AND a.monday <= b.monday
GROUP BY ALL
