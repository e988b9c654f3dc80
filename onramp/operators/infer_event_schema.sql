-- Top-level fields of the JSON-object lines and their types.
WITH o AS (
    SELECT line FROM event_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
f AS (
    SELECT k AS field, json_type(line, '$."' || k || '"') AS kind
    FROM o, unnest(json_keys(line)) AS t(k)
),
c AS (
    SELECT field,
           count(*) FILTER (WHERE kind <> 'NULL') AS lines,
           count(*) FILTER (WHERE kind = 'BIGINT' OR kind = 'UBIGINT') AS ints,
           count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS nums,
           count(*) FILTER (WHERE kind = 'BOOLEAN') AS bools,
           count(*) FILTER (WHERE kind = 'OBJECT') AS objs,
           count(*) FILTER (WHERE kind = 'ARRAY') AS arrs
    FROM f GROUP BY field
)
SELECT field,
       CASE WHEN lines = 0 THEN 'string' WHEN ints = lines THEN 'bigint' WHEN nums = lines THEN 'double'
            WHEN bools = lines THEN 'boolean' WHEN objs = lines THEN 'struct' WHEN arrs = lines THEN 'array'
            ELSE 'string' END AS json_type,
       lines
FROM c
