-- Rows per day against the median of the same weekday in the 8 weeks before.
WITH counts AS (
    SELECT 'user_registration' AS table_name, CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS n FROM user_registration WHERE time IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'app_loaded', CAST(timezone('UTC', time) AS DATE), count(*) FROM app_loaded WHERE time IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT DISTINCT table_name, day + CAST(7 * k AS INTEGER) AS day FROM counts, range(0, 9) r(k)
    WHERE day + CAST(7 * k AS INTEGER) < (SELECT CAST(timezone('UTC', max(time)) AS DATE) FROM app_loaded)
),
history AS (
    SELECT d.table_name, d.day, k, coalesce(c.n, 0) AS n
    FROM days d CROSS JOIN range(1, 9) r(k) LEFT JOIN counts c ON c.table_name = d.table_name AND c.day = d.day - CAST(7 * k AS INTEGER)
),
middle AS (SELECT table_name, day, median(n) AS expected FROM history GROUP BY ALL HAVING median(n) > 0),
spreads AS (
    SELECT table_name, day, any_value(expected) AS expected, greatest(1, sqrt(any_value(expected)), 1.4826 * median(abs(n - expected))) AS spread
    FROM history JOIN middle USING (table_name, day) GROUP BY table_name, day
)
SELECT table_name, day, coalesce(n, 0) AS rows, expected, (coalesce(n, 0) - expected) / spread AS score,
       CASE WHEN score < -5 THEN 'gap' WHEN score > 5 THEN 'spike' ELSE 'normal' END AS verdict
FROM spreads LEFT JOIN counts USING (table_name, day)
