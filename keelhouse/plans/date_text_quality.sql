-- Kinds of raw date text per column: null, blank, iso, us, timestamp or invalid.
WITH vals AS (
    SELECT 'job_extracts' AS TABLE_NAME, 'Open_Date__c' AS COLUMN_NAME, Open_Date__c AS v FROM job_extracts
    UNION ALL SELECT 'job_extracts' AS TABLE_NAME, 'Closed_Date__c' AS COLUMN_NAME, Closed_Date__c AS v FROM job_extracts
    UNION ALL SELECT 'job_extracts' AS TABLE_NAME, 'Targeted_Billing_Date__c' AS COLUMN_NAME, Targeted_Billing_Date__c AS v FROM job_extracts
    UNION ALL SELECT 'job_extracts' AS TABLE_NAME, 'Budgeted_Start_Date__c' AS COLUMN_NAME, Budgeted_Start_Date__c AS v FROM job_extracts
    UNION ALL SELECT 'placement_extracts' AS TABLE_NAME, 'Booking_Date__c' AS COLUMN_NAME, Booking_Date__c AS v FROM placement_extracts
    UNION ALL SELECT 'placement_extracts' AS TABLE_NAME, 'End_Date__c' AS COLUMN_NAME, End_Date__c AS v FROM placement_extracts
    UNION ALL SELECT 'contact_records' AS TABLE_NAME, 'Last_Placement_Date__c' AS COLUMN_NAME, Last_Placement_Date__c AS v FROM contact_records
    UNION ALL SELECT 'submittal_pages' AS TABLE_NAME, 'Stage_Start_Date__c' AS COLUMN_NAME, Stage_Start_Date__c AS v FROM (SELECT unnest(records, recursive := true) FROM submittal_pages)
    UNION ALL SELECT 'submittal_pages' AS TABLE_NAME, 'Stage_End_Date__c' AS COLUMN_NAME, Stage_End_Date__c AS v FROM (SELECT unnest(records, recursive := true) FROM submittal_pages)
    UNION ALL SELECT 'submittal_pages' AS TABLE_NAME, 'CreatedDate__c' AS COLUMN_NAME, CreatedDate__c AS v FROM (SELECT unnest(records, recursive := true) FROM submittal_pages)
), kinds AS (
    SELECT TABLE_NAME, COLUMN_NAME,
        CASE WHEN v IS NULL THEN 'null'
             WHEN regexp_full_match(v, '\s*') THEN 'blank'
             WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL THEN 'iso'
             WHEN regexp_full_match(v, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(v, '%m/%d/%Y') IS NOT NULL THEN 'us'
             WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                  AND try_strptime(v, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL THEN 'timestamp'
             ELSE 'invalid' END AS KIND
    FROM vals
)
SELECT TABLE_NAME, COLUMN_NAME, KIND, count(*) AS ROWS FROM kinds GROUP BY ALL
