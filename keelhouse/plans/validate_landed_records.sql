-- Landed rows breaking a loading rule, one row per failing row and rule.
WITH checked AS (
    SELECT 'job_extracts' AS TABLE_NAME, Id, LastModifiedDate, landed_at, [
        CASE WHEN NOT coalesce(length(Id) = 18 AND regexp_full_match(Id, '[A-Za-z0-9]*'), false) THEN 'bad_id' END,
        CASE WHEN LastModifiedDate < CreatedDate THEN 'modified_before_created' END,
        CASE WHEN landed_at < epoch_ms(LastModifiedDate)::TIMESTAMPTZ THEN 'landed_before_modified' END,
        CASE WHEN (Open_Date__c IS NOT NULL AND NOT (regexp_full_match(Open_Date__c, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                    AND try_strptime(Open_Date__c, '%Y-%m-%d') IS NOT NULL))
                  OR (Targeted_Billing_Date__c IS NOT NULL AND NOT (regexp_full_match(Targeted_Billing_Date__c, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                    AND try_strptime(Targeted_Billing_Date__c, '%Y-%m-%d') IS NOT NULL))
             THEN 'bad_strict_date' END] AS rules
    FROM job_extracts
    UNION ALL
    SELECT 'placement_extracts', Id, LastModifiedDate, landed_at, [CASE WHEN NOT coalesce(length(Id) = 18 AND regexp_full_match(Id, '[A-Za-z0-9]*'), false) THEN 'bad_id' END,
        CASE WHEN LastModifiedDate < CreatedDate THEN 'modified_before_created' END,
        CASE WHEN landed_at < epoch_ms(LastModifiedDate)::TIMESTAMPTZ THEN 'landed_before_modified' END] FROM placement_extracts
    UNION ALL
    SELECT 'user_extracts', Id, LastModifiedDate, landed_at, [CASE WHEN NOT coalesce(length(Id) = 18 AND regexp_full_match(Id, '[A-Za-z0-9]*'), false) THEN 'bad_id' END,
        CASE WHEN LastModifiedDate < CreatedDate THEN 'modified_before_created' END,
        CASE WHEN landed_at < epoch_ms(LastModifiedDate)::TIMESTAMPTZ THEN 'landed_before_modified' END] FROM user_extracts
    UNION ALL
    SELECT 'contact_records', Id, LastModifiedDate, landed_at, [CASE WHEN NOT coalesce(length(Id) = 18 AND regexp_full_match(Id, '[A-Za-z0-9]*'), false) THEN 'bad_id' END,
        CASE WHEN LastModifiedDate < CreatedDate THEN 'modified_before_created' END,
        CASE WHEN landed_at < epoch_ms(LastModifiedDate)::TIMESTAMPTZ THEN 'landed_before_modified' END] FROM contact_records
)
SELECT TABLE_NAME, Id AS ID, LastModifiedDate AS LAST_MODIFIED, landed_at AS LANDED_AT, RULE
FROM (SELECT *, unnest(rules) AS RULE FROM checked) WHERE RULE IS NOT NULL
