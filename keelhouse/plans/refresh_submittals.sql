-- Submittals from the complete response whose first page landed last, created on or after 2023-01-01.
WITH per AS (
    SELECT query_locator,
           count(*) AS pages, count(DISTINCT page_no) AS numbers, min(page_no) AS first_no, max(page_no) AS last_no,
           arg_max(done, page_no) AS last_done, sum(len(records)) AS n_records,
           max(totalSize) AS total, min(totalSize) AS total_min,
           min(CASE WHEN page_no = 0 THEN landed_at END) AS first_landed
    FROM submittal_pages GROUP BY query_locator
), chosen AS (
    SELECT query_locator FROM per
    WHERE first_no = 0 AND pages = numbers AND last_no = pages - 1 AND coalesce(last_done, false)
      AND n_records = total AND total = total_min
    ORDER BY first_landed DESC, query_locator DESC LIMIT 1
), recs AS (
    SELECT unnest(records, recursive := true) FROM submittal_pages WHERE query_locator IN (SELECT query_locator FROM chosen)
), conformed AS (
    SELECT
        "Id" AS ID,
        "Name" AS NAME,
        "CreatedById" AS CREATED_BY,
        "Job__c" AS JOB_ID,
        "Account__c" AS COMPANY_NAME,
        "Rejection_Notes__c" AS REJECTION_NOTES,
        "Rejection_Notification__c" AS REJECTION_REASON,
        "Status__c" AS ATS_STAGE_STATUS,
        "Submittal_Contact_Owner__c" AS CANDIDATE_OWNER,
        "Submittal__c" AS CANDIDATE,
        "Submitted_By__c" AS SUBMITTED_BY,
        CAST("Number_of_Days_in_Stage__c" AS DOUBLE) AS NUMBER_OF_DAYS_IN_STAGE,
        "Stage__c" AS STAGE,
        coalesce(CASE WHEN regexp_full_match("Stage_Start_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime("Stage_Start_Date__c", '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match("Stage_Start_Date__c", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime("Stage_Start_Date__c", '%m/%d/%Y')::DATE END,
           CASE WHEN regexp_full_match("Stage_Start_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime("Stage_Start_Date__c", '%Y-%m-%d %H:%M:%S.%g')::DATE END) AS STAGE_START_DATE,
        coalesce(CASE WHEN regexp_full_match("Stage_End_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime("Stage_End_Date__c", '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match("Stage_End_Date__c", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime("Stage_End_Date__c", '%m/%d/%Y')::DATE END,
           CASE WHEN regexp_full_match("Stage_End_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime("Stage_End_Date__c", '%Y-%m-%d %H:%M:%S.%g')::DATE END) AS STAGE_END_DATE,
        coalesce(CASE WHEN regexp_full_match("CreatedDate__c", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime("CreatedDate__c", '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match("CreatedDate__c", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime("CreatedDate__c", '%m/%d/%Y')::DATE END,
           CASE WHEN regexp_full_match("CreatedDate__c", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime("CreatedDate__c", '%Y-%m-%d %H:%M:%S.%g')::DATE END) AS CREATED_DATE
    FROM recs
)
SELECT * FROM conformed WHERE CREATED_DATE >= DATE '2023-01-01'
