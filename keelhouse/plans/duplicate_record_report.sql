-- Exact duplicates and re-landed copies in the four landed record feeds.
WITH feeds AS (
    SELECT 'job_extracts' AS t, Id, LastModifiedDate, landed_at FROM job_extracts
    UNION ALL SELECT 'placement_extracts', Id, LastModifiedDate, landed_at FROM placement_extracts
    UNION ALL SELECT 'user_extracts', Id, LastModifiedDate, landed_at FROM user_extracts
    UNION ALL SELECT 'contact_records', Id, LastModifiedDate, landed_at FROM contact_records
)
SELECT t AS TABLE_NAME, Id AS ID, LastModifiedDate AS LAST_MODIFIED, 'exact' AS KIND, landed_at AS LANDED_AT, count(*) AS COPIES
FROM feeds GROUP BY t, Id, LastModifiedDate, landed_at HAVING count(*) > 1
UNION ALL
SELECT t, Id, LastModifiedDate, 'relanded', NULL, count(DISTINCT landed_at)
FROM feeds GROUP BY t, Id, LastModifiedDate HAVING count(DISTINCT landed_at) > 1
