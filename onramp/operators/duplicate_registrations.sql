-- Ids with more than one registration row.
SELECT initiator_id, count(*) AS count
FROM user_registration WHERE initiator_id IS NOT NULL
GROUP BY initiator_id HAVING count(*) > 1
