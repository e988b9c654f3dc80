-- The longest path registered, app_loaded, app_loaded, board_opened of each user, step by step.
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
events AS (
    SELECT initiator_id, event, time FROM ev
    UNION SELECT initiator_id, event, time FROM user_registration
    UNION SELECT initiator_id, event, time FROM app_loaded
),
s1 AS (SELECT initiator_id, time FROM events WHERE event = 'registered' AND initiator_id IS NOT NULL AND time IS NOT NULL),
s2 AS (
    SELECT DISTINCT e.initiator_id, e.time FROM events e ASOF JOIN s1 s ON e.initiator_id = s.initiator_id AND e.time > s.time
    WHERE e.event = 'app_loaded' AND e.time <= s.time + INTERVAL 168 HOUR
),
s3 AS (
    SELECT DISTINCT e.initiator_id, e.time FROM events e ASOF JOIN s2 s ON e.initiator_id = s.initiator_id AND e.time > s.time
    WHERE e.event = 'app_loaded' AND e.time <= s.time + INTERVAL 168 HOUR
),
s4 AS (
    SELECT DISTINCT e.initiator_id, e.time FROM events e ASOF JOIN s3 s ON e.initiator_id = s.initiator_id AND e.time > s.time
    WHERE e.event = 'board_opened' AND e.time <= s.time + INTERVAL 672 HOUR
)
SELECT initiator_id, max(steps) AS steps, arg_max(reached_at, steps) AS reached_at
FROM (SELECT initiator_id, 1 AS steps, min(time) AS reached_at FROM s1 GROUP BY ALL UNION ALL SELECT initiator_id, 2 AS steps, min(time) AS reached_at FROM s2 GROUP BY ALL UNION ALL SELECT initiator_id, 3 AS steps, min(time) AS reached_at FROM s3 GROUP BY ALL UNION ALL SELECT initiator_id, 4 AS steps, min(time) AS reached_at FROM s4 GROUP BY ALL)
GROUP BY initiator_id
