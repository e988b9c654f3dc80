-- Calendar-year week labels that differ from ISO year-week labels.
SELECT (CAST(year(CAST(timezone('UTC', time) AS DATE)) AS VARCHAR) || '-' || lpad(CAST(weekofyear(CAST(timezone('UTC', time) AS DATE)) AS VARCHAR), 2, '0')) AS calendar_label, (CAST(isoyear(CAST(timezone('UTC', time) AS DATE)) AS VARCHAR) || '-' || lpad(CAST(weekofyear(CAST(timezone('UTC', time) AS DATE)) AS VARCHAR), 2, '0')) AS iso_label,
       count(*) AS rows, count(DISTINCT initiator_id) AS users
FROM user_registration
WHERE time IS NOT NULL AND (CAST(year(CAST(timezone('UTC', time) AS DATE)) AS VARCHAR) || '-' || lpad(CAST(weekofyear(CAST(timezone('UTC', time) AS DATE)) AS VARCHAR), 2, '0')) <> (CAST(isoyear(CAST(timezone('UTC', time) AS DATE)) AS VARCHAR) || '-' || lpad(CAST(weekofyear(CAST(timezone('UTC', time) AS DATE)) AS VARCHAR), 2, '0'))
GROUP BY ALL
