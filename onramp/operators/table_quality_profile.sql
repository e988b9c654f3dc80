-- Data-quality profile of both stored tables.
WITH t AS (
    SELECT 'user_registration' AS table_name, event, time, initiator_id, channel, CAST(NULL AS VARCHAR) AS device_type, derived_tstamp_day FROM user_registration
    UNION ALL
    SELECT 'app_loaded', event, time, initiator_id, CAST(NULL AS VARCHAR), device_type, derived_tstamp_day FROM app_loaded
),
d AS (SELECT table_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM t) GROUP BY table_name)
SELECT t.table_name, count(*) AS rows,
       count(*) FILTER (WHERE initiator_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE time IS NULL) AS null_times,
       count(DISTINCT initiator_id) AS distinct_ids,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE time IS NOT NULL AND derived_tstamp_day IS NOT NULL AND derived_tstamp_day <> strftime(CAST(timezone('UTC', time) AS DATE), '%Y-%m-%d')) AS mislabelled_days,
       count(*) FILTER (WHERE (CASE WHEN t.table_name = 'user_registration' THEN channel ELSE device_type END) IS NULL) AS null_attributes
FROM t JOIN d USING (table_name)
GROUP BY t.table_name
