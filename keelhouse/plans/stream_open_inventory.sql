-- The open-job count of every run date from 2025-01-02 to 2025-07-01 over the whole landed feed.
WITH openv AS (
    SELECT * FROM job_versions WHERE END_DATE = DATE '9999-12-31'
), cur AS (
    SELECT * EXCLUDE (rn_open) FROM (
        SELECT *, row_number() OVER (PARTITION BY JOB_ID ORDER BY EFFECTIVE_DATE DESC, NAME DESC NULLS LAST, JOB_NUMBER DESC NULLS LAST, STATUS DESC NULLS LAST, COMPANY DESC NULLS LAST, COMPANY_NAME DESC NULLS LAST, RECORD_TYPE_NAME DESC NULLS LAST, OPEN_DATE DESC NULLS LAST, CLOSED_DATE DESC NULLS LAST, TARGETED_BILLING_DATE DESC NULLS LAST, BUDGETED_START_DATE DESC NULLS LAST, INTAKE_COMPLETED DESC NULLS LAST, INTAKE_COMPLETED_DATE DESC NULLS LAST, INVOICE_PAID_DATE DESC NULLS LAST, FEE_AMOUNT DESC NULLS LAST, FEE_TIER DESC NULLS LAST, SALARY_LOW DESC NULLS LAST, SALARY_MID DESC NULLS LAST, MINIMUM_PAY_RATE DESC NULLS LAST, MAXIMUM_PAY_RATE DESC NULLS LAST, FTE DESC NULLS LAST, DAYS_OPEN DESC NULLS LAST, COUNT_TOTAL_SUBMITTALS DESC NULLS LAST, COUNT_TOTAL_OFFERS DESC NULLS LAST, CITY DESC NULLS LAST, STATE_AREA DESC NULLS LAST, REGIONAL_AREA DESC NULLS LAST, INDUSTRY DESC NULLS LAST, JOB_OWNER DESC NULLS LAST, OWNER_ID DESC NULLS LAST, HIRING_MANAGER DESC NULLS LAST, CONTACT DESC NULLS LAST, COMPENSATION_COMMENTS DESC NULLS LAST, EXTERNAL_CHALLENGES DESC NULLS LAST, CREATED_BY_ID DESC NULLS LAST, CREATED_DATE_DT DESC NULLS LAST, CREATED_DATE_TS DESC NULLS LAST, LAST_MODIFIED_BY_ID DESC NULLS LAST, LAST_MODIFIED_DATE_DT DESC NULLS LAST, LAST_MODIFIED_DATE_TS DESC NULLS LAST, IS_DELETED DESC NULLS LAST) AS rn_open FROM openv
    ) WHERE rn_open = 1
), cal AS (
    SELECT CAST(d AS DATE) AS D FROM range(DATE '2025-01-02', DATE '2025-07-02', INTERVAL 1 DAY) t(d)
), x AS (
    SELECT *, CAST(epoch_ms(LastModifiedDate - 18000000) AS DATE) + 1 AS ld FROM job_extracts
), cand AS (
    SELECT cal.D, x.*, row_number() OVER (PARTITION BY cal.D, x.Id ORDER BY x.LastModifiedDate DESC, x.landed_at DESC) AS rn
    FROM cal JOIN x ON x.ld <= cal.D
    LEFT JOIN (SELECT JOB_ID AS cid, EFFECTIVE_DATE AS ceff FROM cur) c ON x.Id = c.cid
    WHERE c.cid IS NULL OR x.ld > c.ceff
), from_feed AS (
    SELECT D,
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
    SELECT cal.D, cur.JOB_ID, cur.NAME, cur.JOB_NUMBER, cur.STATUS, cur.COMPANY, cur.COMPANY_NAME, cur.RECORD_TYPE_NAME, cur.OPEN_DATE, cur.CLOSED_DATE, cur.TARGETED_BILLING_DATE, cur.BUDGETED_START_DATE, cur.INTAKE_COMPLETED, cur.INTAKE_COMPLETED_DATE, cur.INVOICE_PAID_DATE, cur.FEE_AMOUNT, cur.FEE_TIER, cur.SALARY_LOW, cur.SALARY_MID, cur.MINIMUM_PAY_RATE, cur.MAXIMUM_PAY_RATE, cur.FTE, cur.DAYS_OPEN, cur.COUNT_TOTAL_SUBMITTALS, cur.COUNT_TOTAL_OFFERS, cur.CITY, cur.STATE_AREA, cur.REGIONAL_AREA, cur.INDUSTRY, cur.JOB_OWNER, cur.OWNER_ID, cur.HIRING_MANAGER, cur.CONTACT, cur.COMPENSATION_COMMENTS, cur.EXTERNAL_CHALLENGES, cur.CREATED_BY_ID, cur.CREATED_DATE_DT, cur.CREATED_DATE_TS, cur.LAST_MODIFIED_BY_ID, cur.LAST_MODIFIED_DATE_DT, cur.LAST_MODIFIED_DATE_TS, cur.IS_DELETED FROM cal JOIN cur ON true
    WHERE NOT EXISTS (SELECT 1 FROM from_feed f WHERE f.D = cal.D AND f.JOB_ID = cur.JOB_ID)
)
SELECT cal.D AS EFFECTIVE_DATE, count(s.JOB_ID) AS OPEN_INVENTORY
FROM cal LEFT JOIN (SELECT * FROM state WHERE coalesce(IS_DELETED = false, false)
      AND coalesce(lower(STATUS) NOT IN ('closed', 'on hold', 'hold'), true)
      AND coalesce(NOT contains(lower(NAME), 'funnel'), true)
      AND coalesce(NOT (contains(lower(COMPANY_NAME), 'test') OR contains(lower(COMPANY_NAME), 'training')
                        OR contains(lower(COMPANY_NAME), 'corvane')), true)
      AND coalesce(lower(RECORD_TYPE_NAME) IN ('rpo', 'hrpo', 'permanent', 'consulting', 'retained', 'internal recruitment'), false)) s ON s.D = cal.D
GROUP BY cal.D
