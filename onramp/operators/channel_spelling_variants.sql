-- Raw channels grouped by case- and blank-folded value.
SELECT lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS normalized,
       count(DISTINCT channel) AS variants, count(*) AS rows, count(DISTINCT initiator_id) AS users
FROM user_registration WHERE channel IS NOT NULL
GROUP BY ALL
