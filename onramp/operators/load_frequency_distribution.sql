-- Users per number of app loads.
SELECT loads, count(*) AS users
FROM (SELECT initiator_id, count(*) AS loads FROM app_loaded WHERE initiator_id IS NOT NULL GROUP BY initiator_id)
GROUP BY loads
