-- Warning lines of top-level .log files with the first valid date in each line.
SELECT file_name AS FILE_NAME, line_no AS LINE_NO,
       CAST(list_filter(regexp_extract_all(line, '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
                        lambda x: try_strptime(x, '%Y-%m-%d') IS NOT NULL)[1] AS DATE) AS LOG_DATE,
       line AS LINE
FROM run_logs
WHERE suffix(file_name, '.log') AND NOT contains(file_name, '/') AND contains(line, 'WARNING') AND NOT contains(line, 'Atribute')
