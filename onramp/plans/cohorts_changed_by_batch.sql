-- Weekly rows whose totals change when the delivered events join stored history.
WITH obj AS (
    SELECT source_file, line_number, line,
           coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS is_object
    FROM event_lines
),
ev AS (
    SELECT source_file, line_number, line,
           CASE WHEN json_type(line, '$.event') = 'VARCHAR' THEN line ->> '$.event' END AS event,
           CASE WHEN json_type(line, '$.initiator_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(line, '$.initiator_id') AS BIGINT) END AS initiator_id,
           CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' AND regexp_full_match(line ->> '$.timestamp', '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
                THEN TRY_CAST(CASE WHEN regexp_matches(line ->> '$.timestamp', '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                   THEN line ->> '$.timestamp' ELSE (line ->> '$.timestamp') || 'Z' END AS TIMESTAMPTZ)
                WHEN json_type(line, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN to_timestamp(CAST(json_extract_string(line, '$.timestamp') AS DOUBLE)) END AS time,
           CASE WHEN json_type(line, '$.channel') = 'VARCHAR' THEN line ->> '$.channel' END AS channel,
           CASE WHEN json_type(line, '$.campaign') = 'VARCHAR' THEN line ->> '$.campaign' END AS campaign,
           CASE WHEN json_type(line, '$.device_type') = 'VARCHAR' THEN line ->> '$.device_type' END AS device_type,
           CASE WHEN json_type(line, '$.browser_version') = 'VARCHAR' THEN line ->> '$.browser_version' END AS browser_version
    FROM obj WHERE is_object
),
split AS (
    SELECT source_file, line_number,
           CASE WHEN event = 'registered' THEN 'user_registration' ELSE 'app_loaded' END AS table_name,
           event, time, initiator_id,
           CASE WHEN event = 'registered' THEN channel END AS channel,
           CASE WHEN event = 'app_loaded' THEN device_type END AS device_type,
           strftime(CAST(timezone('UTC', time) AS DATE), '%Y-%m-%d') AS derived_tstamp_day
    FROM ev WHERE event IN ('registered', 'app_loaded')
),
all_reg AS (
    SELECT initiator_id, time, channel FROM user_registration
    UNION ALL SELECT initiator_id, time, channel FROM split WHERE table_name = 'user_registration'
),
all_load AS (
    SELECT initiator_id, time FROM app_loaded
    UNION ALL SELECT initiator_id, time FROM split WHERE table_name = 'app_loaded'
),
reg AS (SELECT initiator_id, min(time) AS rt FROM all_reg GROUP BY initiator_id),
first_load AS (SELECT initiator_id, min(time) AS at_time FROM all_load WHERE initiator_id IS NOT NULL GROUP BY initiator_id),
after_users AS (
    SELECT reg.initiator_id, reg.rt, first_load.at_time AS "at",
           CAST(date_diff('day', CAST(date_trunc('week', CAST(timezone('UTC', reg.rt) AS DATE)) AS DATE), CAST(date_trunc('week', CAST(timezone('UTC', first_load.at_time) AS DATE)) AS DATE)) // 7 AS INTEGER) AS week_diff
    FROM reg LEFT JOIN first_load ON reg.initiator_id = first_load.initiator_id
),
before_users AS (
    SELECT r.initiator_id, r.rt,
           CAST(date_diff('day', CAST(date_trunc('week', CAST(timezone('UTC', r.rt) AS DATE)) AS DATE), CAST(date_trunc('week', CAST(timezone('UTC', l.at_time) AS DATE)) AS DATE)) // 7 AS INTEGER) AS week_diff
    FROM (SELECT initiator_id, min(time) AS rt FROM user_registration GROUP BY initiator_id) r
    LEFT JOIN (SELECT initiator_id, min(time) AS at_time FROM app_loaded WHERE initiator_id IS NOT NULL GROUP BY initiator_id) l
      ON r.initiator_id = l.initiator_id
),
b AS (SELECT (CAST(year(CAST(timezone('UTC', rt) AS DATE)) AS VARCHAR) || '-' || lpad(CAST(weekofyear(CAST(timezone('UTC', rt) AS DATE)) AS VARCHAR), 2, '0')) AS registration_week, count(initiator_id) AS total_registered,
           count(*) FILTER (WHERE week_diff = 0) AS total_converted
    FROM before_users GROUP BY ALL),
a AS (SELECT (CAST(year(CAST(timezone('UTC', rt) AS DATE)) AS VARCHAR) || '-' || lpad(CAST(weekofyear(CAST(timezone('UTC', rt) AS DATE)) AS VARCHAR), 2, '0')) AS registration_week, count(initiator_id) AS total_registered,
           count(*) FILTER (WHERE week_diff = 0) AS total_converted
    FROM after_users GROUP BY ALL)
SELECT coalesce(b.registration_week, a.registration_week) AS registration_week,
       b.total_registered AS before_registered, b.total_converted AS before_converted,
       a.total_registered AS after_registered, a.total_converted AS after_converted
FROM b FULL OUTER JOIN a ON b.registration_week IS NOT DISTINCT FROM a.registration_week
WHERE b.total_registered IS DISTINCT FROM a.total_registered
   OR b.total_converted IS DISTINCT FROM a.total_converted
