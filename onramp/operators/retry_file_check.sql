-- Each '-retry1' file against its original.
WITH r AS (
    SELECT DISTINCT source_file AS retry_file, replace(source_file, '-retry1.jsonl', '.jsonl') AS original_file
    FROM event_lines WHERE source_file LIKE '%-retry1.jsonl'
),
stats AS (
    SELECT r.retry_file, r.original_file,
           (SELECT count(*) FROM event_lines x WHERE x.source_file = r.retry_file) AS lines,
           EXISTS (SELECT 1 FROM event_lines x WHERE x.source_file = r.original_file) AS original_present,
           NOT EXISTS (
               (SELECT line_number, line FROM event_lines x WHERE x.source_file = r.retry_file
                EXCEPT SELECT line_number, line FROM event_lines y WHERE y.source_file = r.original_file)
               UNION ALL
               (SELECT line_number, line FROM event_lines y WHERE y.source_file = r.original_file
                EXCEPT SELECT line_number, line FROM event_lines x WHERE x.source_file = r.retry_file)
           ) AS same
    FROM r
)
SELECT retry_file, original_file, lines, original_present, original_present AND same AS identical FROM stats
