-- Job change records too late to apply in order: stale, or out of order against earlier landings.
WITH openv AS (
    SELECT JOB_ID, max(EFFECTIVE_DATE) AS s FROM job_versions WHERE END_DATE = DATE '9999-12-31' GROUP BY JOB_ID
), x AS (
    SELECT Id, LastModifiedDate, landed_at, CAST(epoch_ms(LastModifiedDate - 18000000) AS DATE) + 1 AS LOAD_DAY FROM job_extracts
), labelled AS (
    SELECT x.*,
        CASE WHEN o.s IS NOT NULL AND x.LOAD_DAY <= o.s THEN 'stale'
             WHEN EXISTS (SELECT 1 FROM x y WHERE y.Id = x.Id AND y.landed_at < x.landed_at AND y.LOAD_DAY > x.LOAD_DAY)
             THEN 'out_of_order' END AS REASON
    FROM x LEFT JOIN openv o ON o.JOB_ID = x.Id
)
SELECT Id, LastModifiedDate, landed_at, LOAD_DAY, REASON FROM labelled WHERE REASON IS NOT NULL
