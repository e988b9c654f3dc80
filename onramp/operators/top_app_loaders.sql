-- The ten users with most app loads.
SELECT CAST(row_number() OVER (ORDER BY loads DESC, initiator_id ASC) AS INTEGER) AS rank, initiator_id, loads,
       CAST(loads AS DOUBLE) / (SELECT count(*) FROM app_loaded) AS share
FROM (SELECT initiator_id, count(*) AS loads FROM app_loaded WHERE initiator_id IS NOT NULL GROUP BY initiator_id)
ORDER BY loads DESC, initiator_id ASC
LIMIT 10
