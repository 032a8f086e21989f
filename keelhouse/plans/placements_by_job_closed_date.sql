-- Latest undeleted source placements whose parent job is retained or missing.
WITH lp AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn
                   FROM placement_extracts) WHERE rn = 1 AND IsDeleted = false
), lj AS (
    SELECT Id,
           CASE WHEN regexp_full_match(Closed_Date__c, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(Closed_Date__c, '%Y-%m-%d')::DATE END AS cd
    FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn
          FROM job_extracts) WHERE rn = 1
)
SELECT lp.Id AS PLACEMENT_ID, lp.Job__c AS JOB_ID, lj.cd AS JOB_CLOSED_DATE
FROM lp LEFT JOIN lj ON lp.Job__c = lj.Id
WHERE lj.cd IS NULL OR lj.cd >= DATE '2020-01-01'
