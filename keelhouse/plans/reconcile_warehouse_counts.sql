-- Source and warehouse counts of jobs, placements, submittals and contacts on 2025-03-04.
WITH openv AS (
    SELECT * FROM job_versions WHERE END_DATE = DATE '9999-12-31'
), cur AS (
    SELECT * EXCLUDE (rn_open) FROM (
        SELECT *, row_number() OVER (PARTITION BY JOB_ID ORDER BY EFFECTIVE_DATE DESC, NAME DESC NULLS LAST, JOB_NUMBER DESC NULLS LAST, STATUS DESC NULLS LAST, COMPANY DESC NULLS LAST, COMPANY_NAME DESC NULLS LAST, RECORD_TYPE_NAME DESC NULLS LAST, OPEN_DATE DESC NULLS LAST, CLOSED_DATE DESC NULLS LAST, TARGETED_BILLING_DATE DESC NULLS LAST, BUDGETED_START_DATE DESC NULLS LAST, INTAKE_COMPLETED DESC NULLS LAST, INTAKE_COMPLETED_DATE DESC NULLS LAST, INVOICE_PAID_DATE DESC NULLS LAST, FEE_AMOUNT DESC NULLS LAST, FEE_TIER DESC NULLS LAST, SALARY_LOW DESC NULLS LAST, SALARY_MID DESC NULLS LAST, MINIMUM_PAY_RATE DESC NULLS LAST, MAXIMUM_PAY_RATE DESC NULLS LAST, FTE DESC NULLS LAST, DAYS_OPEN DESC NULLS LAST, COUNT_TOTAL_SUBMITTALS DESC NULLS LAST, COUNT_TOTAL_OFFERS DESC NULLS LAST, CITY DESC NULLS LAST, STATE_AREA DESC NULLS LAST, REGIONAL_AREA DESC NULLS LAST, INDUSTRY DESC NULLS LAST, JOB_OWNER DESC NULLS LAST, OWNER_ID DESC NULLS LAST, HIRING_MANAGER DESC NULLS LAST, CONTACT DESC NULLS LAST, COMPENSATION_COMMENTS DESC NULLS LAST, EXTERNAL_CHALLENGES DESC NULLS LAST, CREATED_BY_ID DESC NULLS LAST, CREATED_DATE_DT DESC NULLS LAST, CREATED_DATE_TS DESC NULLS LAST, LAST_MODIFIED_BY_ID DESC NULLS LAST, LAST_MODIFIED_DATE_DT DESC NULLS LAST, LAST_MODIFIED_DATE_TS DESC NULLS LAST, IS_DELETED DESC NULLS LAST) AS rn_open FROM openv
    ) WHERE rn_open = 1
), cand AS (
    SELECT x.*, row_number() OVER (PARTITION BY x.Id ORDER BY x.LastModifiedDate DESC, x.landed_at DESC) AS rn
    FROM job_extracts x LEFT JOIN (SELECT JOB_ID AS cid, EFFECTIVE_DATE AS ceff FROM cur) c ON x.Id = c.cid
    WHERE x.LastModifiedDate < epoch_ms(TIMESTAMP '2025-03-04 05:00:00')
      AND (c.cid IS NULL OR CAST(epoch_ms(x.LastModifiedDate - 18000000) AS DATE) + 1 > c.ceff)
), from_feed AS (
    SELECT
        "Id" AS JOB_ID,
        "Name" AS NAME,
        "Job_Number__c" AS JOB_NUMBER,
        "Status__c" AS STATUS,
        "Account__c" AS COMPANY,
        "Account_Name__c" AS COMPANY_NAME,
        "Record_Type_Name__c" AS RECORD_TYPE_NAME,
        CASE WHEN regexp_full_match("Open_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime("Open_Date__c", '%Y-%m-%d')::DATE END AS OPEN_DATE,
        coalesce(CASE WHEN regexp_full_match("Closed_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime("Closed_Date__c", '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match("Closed_Date__c", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime("Closed_Date__c", '%m/%d/%Y')::DATE END,
           CASE WHEN regexp_full_match("Closed_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime("Closed_Date__c", '%Y-%m-%d %H:%M:%S.%g')::DATE END) AS CLOSED_DATE,
        CASE WHEN regexp_full_match("Targeted_Billing_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime("Targeted_Billing_Date__c", '%Y-%m-%d')::DATE END AS TARGETED_BILLING_DATE,
        coalesce(CASE WHEN regexp_full_match("Budgeted_Start_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime("Budgeted_Start_Date__c", '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match("Budgeted_Start_Date__c", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime("Budgeted_Start_Date__c", '%m/%d/%Y')::DATE END,
           CASE WHEN regexp_full_match("Budgeted_Start_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime("Budgeted_Start_Date__c", '%Y-%m-%d %H:%M:%S.%g')::DATE END) AS BUDGETED_START_DATE,
        CAST("Intake_Completed__c" AS BOOLEAN) AS INTAKE_COMPLETED,
        CAST(epoch_ms("Intake_Completed_Date__c") AS DATE) AS INTAKE_COMPLETED_DATE,
        CAST(epoch_ms("Invoice_Paid_Date__c") AS DATE) AS INVOICE_PAID_DATE,
        CAST("Fee_Amount__c" AS DOUBLE) AS FEE_AMOUNT,
        "Fee_Tier__c" AS FEE_TIER,
        CAST("Salary_Low__c" AS DOUBLE) AS SALARY_LOW,
        CAST("Salary_High__c" AS DOUBLE) AS SALARY_MID,
        CAST("Minimum_Pay_Rate__c" AS DOUBLE) AS MINIMUM_PAY_RATE,
        CAST("Maximum_Pay_Rate__c" AS DOUBLE) AS MAXIMUM_PAY_RATE,
        CAST("FTE__c" AS DOUBLE) AS FTE,
        CAST("Days_Open__c" AS DOUBLE) AS DAYS_OPEN,
        CAST("Total_Submittals__c" AS DOUBLE) AS COUNT_TOTAL_SUBMITTALS,
        CAST("Total_Offers2__c" AS DOUBLE) AS COUNT_TOTAL_OFFERS,
        "City__c" AS CITY,
        "State_Area__c" AS STATE_AREA,
        "Regional_Area__c" AS REGIONAL_AREA,
        "Industry__c" AS INDUSTRY,
        "Job_Owner__c" AS JOB_OWNER,
        "OwnerId" AS OWNER_ID,
        "Hiring_Manager__c" AS HIRING_MANAGER,
        "Contact__c" AS CONTACT,
        "Compensation_Comments__c" AS COMPENSATION_COMMENTS,
        "Challenges_External__c" AS EXTERNAL_CHALLENGES,
        "CreatedById" AS CREATED_BY_ID,
        CAST((epoch_ms("CreatedDate" - "CreatedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS DATE) AS CREATED_DATE_DT,
        (epoch_ms("CreatedDate" - "CreatedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS CREATED_DATE_TS,
        "LastModifiedById" AS LAST_MODIFIED_BY_ID,
        CAST((epoch_ms("LastModifiedDate" - "LastModifiedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS DATE) AS LAST_MODIFIED_DATE_DT,
        (epoch_ms("LastModifiedDate" - "LastModifiedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS LAST_MODIFIED_DATE_TS,
        CAST("IsDeleted" AS BOOLEAN) AS IS_DELETED
    FROM cand WHERE rn = 1
), state AS (
    SELECT * FROM from_feed
    UNION ALL
    SELECT JOB_ID, NAME, JOB_NUMBER, STATUS, COMPANY, COMPANY_NAME, RECORD_TYPE_NAME, OPEN_DATE, CLOSED_DATE, TARGETED_BILLING_DATE, BUDGETED_START_DATE, INTAKE_COMPLETED, INTAKE_COMPLETED_DATE, INVOICE_PAID_DATE, FEE_AMOUNT, FEE_TIER, SALARY_LOW, SALARY_MID, MINIMUM_PAY_RATE, MAXIMUM_PAY_RATE, FTE, DAYS_OPEN, COUNT_TOTAL_SUBMITTALS, COUNT_TOTAL_OFFERS, CITY, STATE_AREA, REGIONAL_AREA, INDUSTRY, JOB_OWNER, OWNER_ID, HIRING_MANAGER, CONTACT, COMPENSATION_COMMENTS, EXTERNAL_CHALLENGES, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, LAST_MODIFIED_BY_ID, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, IS_DELETED FROM cur WHERE JOB_ID NOT IN (SELECT JOB_ID FROM from_feed)
)
, keep_state AS (
    SELECT * FROM state WHERE IS_DELETED = false AND (CLOSED_DATE IS NULL OR CLOSED_DATE >= DATE '2020-01-01')
), wh_jobs AS (
    SELECT * FROM job_versions WHERE END_DATE = DATE '9999-12-31' AND IS_DELETED = false
      AND (CLOSED_DATE IS NULL OR CLOSED_DATE >= DATE '2020-01-01')
), lp AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn
                   FROM placement_extracts WHERE LastModifiedDate < epoch_ms(TIMESTAMP '2025-03-04 05:00:00'))
    WHERE rn = 1 AND IsDeleted = false
), p_src AS (
    SELECT lp.Id FROM lp
    WHERE lp.Job__c IS NULL OR lp.Job__c NOT IN (SELECT JOB_ID FROM state) OR lp.Job__c IN (SELECT JOB_ID FROM keep_state)
), per AS (
    SELECT query_locator, count(*) AS pages, count(DISTINCT page_no) AS numbers, min(page_no) AS first_no,
           max(page_no) AS last_no, arg_max(done, page_no) AS last_done, sum(len(records)) AS n_records,
           max(totalSize) AS total, min(totalSize) AS total_min, min(CASE WHEN page_no = 0 THEN landed_at END) AS first_landed
    FROM submittal_pages GROUP BY query_locator
), chosen AS (
    SELECT query_locator FROM per
    WHERE first_no = 0 AND pages = numbers AND last_no = pages - 1 AND coalesce(last_done, false)
      AND n_records = total AND total = total_min
    ORDER BY first_landed DESC, query_locator DESC LIMIT 1
), subs AS (
    SELECT r.Id AS ID FROM (SELECT unnest(records) AS r FROM submittal_pages WHERE query_locator IN (SELECT query_locator FROM chosen))
    WHERE coalesce(
        CASE WHEN regexp_full_match(r.CreatedDate__c, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(r.CreatedDate__c, '%Y-%m-%d')::DATE END,
        CASE WHEN regexp_full_match(r.CreatedDate__c, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(r.CreatedDate__c, '%m/%d/%Y')::DATE END,
        CASE WHEN regexp_full_match(r.CreatedDate__c, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
             THEN try_strptime(r.CreatedDate__c, '%Y-%m-%d %H:%M:%S.%g')::DATE END) >= DATE '2023-01-01'
), lc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn
                   FROM contact_records) WHERE rn = 1
), contacts AS (
    SELECT Id FROM lc
    WHERE year(epoch_ms(CreatedDate)) BETWEEN 2021 AND 2026 AND IsDeleted = false
      AND CAST(epoch_ms(CreatedDate - CreatedDate % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York' AS DATE) >= DATE '2021-01-01'
), counts AS (
    SELECT 'Jobs' AS ENTITY, (SELECT count(*) FROM keep_state) AS s, (SELECT count(*) FROM wh_jobs) AS w
    UNION ALL SELECT 'Placements', (SELECT count(DISTINCT Id) FROM p_src),
        (SELECT count(*) FROM placement_versions p JOIN wh_jobs j ON p.JOB = j.JOB_ID WHERE p.END_DATE = DATE '9999-12-31')
    UNION ALL SELECT 'Submittals', (SELECT count(DISTINCT ID) FROM subs), (SELECT count(*) FROM subs)
    UNION ALL SELECT 'Contacts', (SELECT count(DISTINCT Id) FROM contacts), (SELECT count(*) FROM contacts)
)
SELECT ENTITY, s AS SOURCE_COUNT, w AS WAREHOUSE_COUNT,
       CASE WHEN s = w THEN 'Equal' ELSE 'Un-Equal' END AS CHECK_RESULT,
       CASE WHEN s > w THEN 'source' WHEN w > s THEN 'warehouse' END AS AHEAD,
       abs(s - w) AS GAP, DATE '2025-03-04' AS EFFECTIVE_DATE
FROM counts
