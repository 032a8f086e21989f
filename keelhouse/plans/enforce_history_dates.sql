-- Every surviving version of jobs and placements history, with its end before and after the repair.
WITH stored AS (
    SELECT 'jobs' AS ENTITY, JOB_ID AS RECORD_ID, EFFECTIVE_DATE, END_DATE FROM job_versions
    UNION ALL
    SELECT 'placements', PLACEMENT_ID, EFFECTIVE_DATE, END_DATE FROM placement_versions
), versions AS (
    SELECT ENTITY, RECORD_ID, EFFECTIVE_DATE, max(END_DATE) AS STORED_END_DATE, count(*) AS STORED_ROWS
    FROM stored GROUP BY ALL
)
SELECT ENTITY, RECORD_ID, EFFECTIVE_DATE, STORED_END_DATE,
       coalesce(lead(EFFECTIVE_DATE) OVER (PARTITION BY ENTITY, RECORD_ID ORDER BY EFFECTIVE_DATE) - 1, DATE '9999-12-31') AS END_DATE,
       STORED_ROWS
FROM versions
