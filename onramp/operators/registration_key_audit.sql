-- Registration rows against distinct ids, NULL as one id.
SELECT count(*) AS rows,
       count(DISTINCT initiator_id) + max(CASE WHEN initiator_id IS NULL THEN 1 ELSE 0 END) AS distinct_ids
FROM user_registration
