-- The warning digest of 2025-03-04 from top-level .log files.
WITH w AS (
    SELECT file_name, line_no, line FROM run_logs
    WHERE suffix(file_name, '.log') AND NOT contains(file_name, '/')
      AND contains(line, 'WARNING') AND contains(line, '2025-03-04') AND NOT contains(line, 'Atribute')
)
SELECT CASE WHEN count(*) > 0 THEN 'WARNING messages in logs found 2025-03-04'
            ELSE 'Normal performance for warehouse scripts 2025-03-04' END AS SUBJECT,
       CASE WHEN count(*) > 0 THEN string_agg(file_name || ': ' || line, chr(10) ORDER BY file_name, line_no)
            ELSE 'No warning messages found in warehouse logs for today.' END AS BODY,
       count(*) AS N_WARNINGS
FROM w
