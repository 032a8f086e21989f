-- Versions of submittals over the complete pulls, one pull per UTC date.
WITH per AS (
    SELECT query_locator,
           count(*) AS pages, count(DISTINCT page_no) AS numbers, min(page_no) AS first_no, max(page_no) AS last_no,
           arg_max(done, page_no) AS last_done, sum(len(records)) AS n_records,
           max(totalSize) AS total, min(totalSize) AS total_min,
           min(CASE WHEN page_no = 0 THEN landed_at END) AS first_landed
    FROM submittal_pages GROUP BY query_locator
), complete AS (
    SELECT query_locator, first_landed, CAST(first_landed AT TIME ZONE 'UTC' AS DATE) AS pulled FROM per
    WHERE first_no = 0 AND pages = numbers AND last_no = pages - 1 AND coalesce(last_done, false)
      AND n_records = total AND total = total_min
), pulls AS (
    SELECT query_locator, pulled, row_number() OVER (ORDER BY pulled) AS no, lead(pulled) OVER (ORDER BY pulled) AS next_pulled
    FROM (SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY pulled ORDER BY first_landed DESC, query_locator DESC) = 1)
), recs AS (
    SELECT no, pulled, next_pulled, page_no, place, r.* FROM (
        SELECT p.no, p.pulled, p.next_pulled, s.page_no, unnest(s.records) AS r, generate_subscripts(s.records, 1) AS place
        FROM submittal_pages s JOIN pulls p USING (query_locator))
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
           CASE WHEN regexp_full_match("CreatedDate__c", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime("CreatedDate__c", '%Y-%m-%d %H:%M:%S.%g')::DATE END) AS CREATED_DATE,
        no, pulled, next_pulled, page_no, place
    FROM recs
), counted AS (
    SELECT * FROM conformed WHERE CREATED_DATE >= DATE '2023-01-01'
    QUALIFY row_number() OVER (PARTITION BY ID, no ORDER BY page_no DESC, place DESC) = 1
), compared AS (
    SELECT *, to_json((SELECT x FROM (SELECT NAME, CREATED_BY, JOB_ID, COMPANY_NAME, REJECTION_NOTES, REJECTION_REASON, ATS_STAGE_STATUS, CANDIDATE_OWNER,
        CANDIDATE, SUBMITTED_BY, STAGE, STAGE_START_DATE, STAGE_END_DATE, CREATED_DATE) x)) AS content
    FROM counted
), marked AS (
    SELECT *, coalesce(lag(no) OVER w = no - 1 AND lag(content) OVER w = content, false) AS same FROM compared WINDOW w AS (PARTITION BY ID ORDER BY no)
), spans AS (
    SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY ID ORDER BY no) AS version FROM marked
), ends AS (
    SELECT ID, version, arg_max(coalesce(next_pulled - 1, DATE '9999-12-31'), no) AS END_DATE FROM spans GROUP BY ID, version
)
SELECT ID, NAME, CREATED_BY, JOB_ID, COMPANY_NAME, REJECTION_NOTES, REJECTION_REASON, ATS_STAGE_STATUS, CANDIDATE_OWNER, CANDIDATE, SUBMITTED_BY,
       NUMBER_OF_DAYS_IN_STAGE, STAGE, STAGE_START_DATE, STAGE_END_DATE, CREATED_DATE, pulled AS EFFECTIVE_DATE, END_DATE
FROM spans JOIN ends USING (ID, version) WHERE NOT same
