-- The delivery manifest against the lines received.
WITH f AS (
    SELECT source_file, count(*) AS notices, max(declared_lines) AS declared_lines, min(delivered_at) AS first_delivered_at
    FROM event_files GROUP BY source_file
),
l AS (SELECT source_file, count(*) AS actual_lines FROM event_lines GROUP BY source_file)
SELECT coalesce(f.source_file, l.source_file) AS source_file,
       coalesce(notices, 0) AS notices, declared_lines, coalesce(actual_lines, 0) AS actual_lines, first_delivered_at,
       CASE WHEN coalesce(notices, 0) = 0 THEN 'unannounced'
            WHEN coalesce(actual_lines, 0) = 0 THEN 'missing'
            WHEN declared_lines IS NULL THEN 'undeclared'
            WHEN declared_lines <> coalesce(actual_lines, 0) THEN 'mismatch'
            ELSE 'ok' END AS status
FROM f FULL OUTER JOIN l ON f.source_file = l.source_file
