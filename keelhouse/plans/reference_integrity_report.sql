-- Lookup and parent ids in the landed records that point to no known record.
WITH known_jobs AS (
    SELECT Id AS k FROM job_extracts UNION SELECT JOB_ID FROM job_versions
), vals AS (
    SELECT 'job_extracts' AS TABLE_NAME, 'Fee_Tier__c' AS COLUMN_NAME, Fee_Tier__c AS VALUE,
           Fee_Tier__c NOT IN (SELECT Id FROM fee_tiers) AS dangling FROM job_extracts
    UNION ALL SELECT 'placement_extracts', 'Billing_Term__c', Billing_Term__c, Billing_Term__c NOT IN (SELECT Id FROM billing_terms) FROM placement_extracts
    UNION ALL SELECT 'placement_extracts', 'Fee_Tier__c', Fee_Tier__c, Fee_Tier__c NOT IN (SELECT Id FROM fee_tiers) FROM placement_extracts
    UNION ALL SELECT 'placement_extracts', 'Job__c', Job__c, Job__c NOT IN (SELECT k FROM known_jobs) FROM placement_extracts
    UNION ALL SELECT 'user_extracts', 'ManagerId', ManagerId, ManagerId NOT IN (SELECT Id FROM user_extracts) FROM user_extracts
    UNION ALL SELECT 'submittal_pages', 'Job__c', r.Job__c, r.Job__c NOT IN (SELECT k FROM known_jobs)
              FROM (SELECT unnest(records) AS r FROM submittal_pages)
)
SELECT TABLE_NAME, COLUMN_NAME, VALUE, count(*) AS ROWS FROM vals
WHERE VALUE IS NOT NULL AND VALUE <> '' AND dangling
GROUP BY TABLE_NAME, COLUMN_NAME, VALUE
