-- Jobs history with every job rebuilt from its records modified in [2025-01-01 05:00Z, 2025-07-01 05:00Z).
WITH chosen AS (
    SELECT *, CAST(epoch_ms(LastModifiedDate - 18000000) AS DATE) + 1 AS load_day FROM job_extracts
    WHERE LastModifiedDate >= epoch_ms(TIMESTAMP '2025-01-01 05:00:00') AND LastModifiedDate < epoch_ms(TIMESTAMP '2025-07-01 05:00:00')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id, load_day ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn FROM chosen
), days AS (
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
        CAST("IsDeleted" AS BOOLEAN) AS IS_DELETED,
        load_day
    FROM ranked WHERE rn = 1
), firsts AS (
    SELECT JOB_ID, min(load_day) AS f FROM days GROUP BY JOB_ID
), before AS (
    SELECT v.*, firsts.f FROM job_versions v JOIN firsts USING (JOB_ID) WHERE v.EFFECTIVE_DATE < firsts.f
), seed AS (
    SELECT * EXCLUDE (rn, f) FROM (
        SELECT *, row_number() OVER (PARTITION BY JOB_ID ORDER BY EFFECTIVE_DATE DESC, NAME DESC NULLS LAST, JOB_NUMBER DESC NULLS LAST, STATUS DESC NULLS LAST, COMPANY DESC NULLS LAST, COMPANY_NAME DESC NULLS LAST, RECORD_TYPE_NAME DESC NULLS LAST, OPEN_DATE DESC NULLS LAST, CLOSED_DATE DESC NULLS LAST, TARGETED_BILLING_DATE DESC NULLS LAST, BUDGETED_START_DATE DESC NULLS LAST, INTAKE_COMPLETED DESC NULLS LAST, INTAKE_COMPLETED_DATE DESC NULLS LAST, INVOICE_PAID_DATE DESC NULLS LAST, FEE_AMOUNT DESC NULLS LAST, FEE_TIER DESC NULLS LAST, SALARY_LOW DESC NULLS LAST, SALARY_MID DESC NULLS LAST, MINIMUM_PAY_RATE DESC NULLS LAST, MAXIMUM_PAY_RATE DESC NULLS LAST, FTE DESC NULLS LAST, DAYS_OPEN DESC NULLS LAST, COUNT_TOTAL_SUBMITTALS DESC NULLS LAST, COUNT_TOTAL_OFFERS DESC NULLS LAST, CITY DESC NULLS LAST, STATE_AREA DESC NULLS LAST, REGIONAL_AREA DESC NULLS LAST, INDUSTRY DESC NULLS LAST, JOB_OWNER DESC NULLS LAST, OWNER_ID DESC NULLS LAST, HIRING_MANAGER DESC NULLS LAST, CONTACT DESC NULLS LAST, COMPENSATION_COMMENTS DESC NULLS LAST, EXTERNAL_CHALLENGES DESC NULLS LAST, CREATED_BY_ID DESC NULLS LAST, CREATED_DATE_DT DESC NULLS LAST, CREATED_DATE_TS DESC NULLS LAST, LAST_MODIFIED_BY_ID DESC NULLS LAST, LAST_MODIFIED_DATE_DT DESC NULLS LAST, LAST_MODIFIED_DATE_TS DESC NULLS LAST, IS_DELETED DESC NULLS LAST, END_DATE DESC) AS rn
        FROM before WHERE END_DATE >= f - 1) WHERE rn = 1
), seq AS (
    SELECT JOB_ID, NAME, JOB_NUMBER, STATUS, COMPANY, COMPANY_NAME, RECORD_TYPE_NAME, OPEN_DATE, CLOSED_DATE, TARGETED_BILLING_DATE, BUDGETED_START_DATE, INTAKE_COMPLETED, INTAKE_COMPLETED_DATE, INVOICE_PAID_DATE, FEE_AMOUNT, FEE_TIER, SALARY_LOW, SALARY_MID, MINIMUM_PAY_RATE, MAXIMUM_PAY_RATE, FTE, DAYS_OPEN, COUNT_TOTAL_SUBMITTALS, COUNT_TOTAL_OFFERS, CITY, STATE_AREA, REGIONAL_AREA, INDUSTRY, JOB_OWNER, OWNER_ID, HIRING_MANAGER, CONTACT, COMPENSATION_COMMENTS, EXTERNAL_CHALLENGES, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, LAST_MODIFIED_BY_ID, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, IS_DELETED, EFFECTIVE_DATE AS d, true AS is_seed FROM seed
    UNION ALL
    SELECT JOB_ID, NAME, JOB_NUMBER, STATUS, COMPANY, COMPANY_NAME, RECORD_TYPE_NAME, OPEN_DATE, CLOSED_DATE, TARGETED_BILLING_DATE, BUDGETED_START_DATE, INTAKE_COMPLETED, INTAKE_COMPLETED_DATE, INVOICE_PAID_DATE, FEE_AMOUNT, FEE_TIER, SALARY_LOW, SALARY_MID, MINIMUM_PAY_RATE, MAXIMUM_PAY_RATE, FTE, DAYS_OPEN, COUNT_TOTAL_SUBMITTALS, COUNT_TOTAL_OFFERS, CITY, STATE_AREA, REGIONAL_AREA, INDUSTRY, JOB_OWNER, OWNER_ID, HIRING_MANAGER, CONTACT, COMPENSATION_COMMENTS, EXTERNAL_CHALLENGES, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, LAST_MODIFIED_BY_ID, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, IS_DELETED, load_day, false FROM days
), cmp AS (
    SELECT *, lag(row(NAME, JOB_NUMBER, STATUS, COMPANY, COMPANY_NAME, RECORD_TYPE_NAME, OPEN_DATE, CLOSED_DATE, TARGETED_BILLING_DATE, BUDGETED_START_DATE, INTAKE_COMPLETED, INTAKE_COMPLETED_DATE, INVOICE_PAID_DATE, FEE_AMOUNT, FEE_TIER, SALARY_LOW, SALARY_MID, MINIMUM_PAY_RATE, MAXIMUM_PAY_RATE, FTE, COUNT_TOTAL_SUBMITTALS, COUNT_TOTAL_OFFERS, CITY, STATE_AREA, REGIONAL_AREA, INDUSTRY, JOB_OWNER, OWNER_ID, HIRING_MANAGER, CONTACT, COMPENSATION_COMMENTS, EXTERNAL_CHALLENGES, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, IS_DELETED)) OVER w AS prev, row(NAME, JOB_NUMBER, STATUS, COMPANY, COMPANY_NAME, RECORD_TYPE_NAME, OPEN_DATE, CLOSED_DATE, TARGETED_BILLING_DATE, BUDGETED_START_DATE, INTAKE_COMPLETED, INTAKE_COMPLETED_DATE, INVOICE_PAID_DATE, FEE_AMOUNT, FEE_TIER, SALARY_LOW, SALARY_MID, MINIMUM_PAY_RATE, MAXIMUM_PAY_RATE, FTE, COUNT_TOTAL_SUBMITTALS, COUNT_TOTAL_OFFERS, CITY, STATE_AREA, REGIONAL_AREA, INDUSTRY, JOB_OWNER, OWNER_ID, HIRING_MANAGER, CONTACT, COMPENSATION_COMMENTS, EXTERNAL_CHALLENGES, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, IS_DELETED) AS cur_row, row_number() OVER w AS k
    FROM seq WINDOW w AS (PARTITION BY JOB_ID ORDER BY d, is_seed DESC)
), kept AS (
    SELECT * FROM cmp WHERE is_seed OR k = 1 OR prev IS DISTINCT FROM cur_row
), ver AS (
    SELECT *, coalesce(lead(d) OVER (PARTITION BY JOB_ID ORDER BY d, is_seed DESC) - 1, DATE '9999-12-31') AS new_end FROM kept
), seed_end AS (
    SELECT s.*, v.new_end FROM seed s JOIN ver v ON s.JOB_ID = v.JOB_ID AND v.is_seed
)
SELECT * FROM job_versions WHERE JOB_ID NOT IN (SELECT JOB_ID FROM firsts)
UNION ALL
SELECT b.* EXCLUDE (f) REPLACE (
    CASE WHEN se.JOB_ID IS NOT NULL
              AND row(b.JOB_ID, b.NAME, b.JOB_NUMBER, b.STATUS, b.COMPANY, b.COMPANY_NAME, b.RECORD_TYPE_NAME, b.OPEN_DATE, b.CLOSED_DATE, b.TARGETED_BILLING_DATE, b.BUDGETED_START_DATE, b.INTAKE_COMPLETED, b.INTAKE_COMPLETED_DATE, b.INVOICE_PAID_DATE, b.FEE_AMOUNT, b.FEE_TIER, b.SALARY_LOW, b.SALARY_MID, b.MINIMUM_PAY_RATE, b.MAXIMUM_PAY_RATE, b.FTE, b.DAYS_OPEN, b.COUNT_TOTAL_SUBMITTALS, b.COUNT_TOTAL_OFFERS, b.CITY, b.STATE_AREA, b.REGIONAL_AREA, b.INDUSTRY, b.JOB_OWNER, b.OWNER_ID, b.HIRING_MANAGER, b.CONTACT, b.COMPENSATION_COMMENTS, b.EXTERNAL_CHALLENGES, b.CREATED_BY_ID, b.CREATED_DATE_DT, b.CREATED_DATE_TS, b.LAST_MODIFIED_BY_ID, b.LAST_MODIFIED_DATE_DT, b.LAST_MODIFIED_DATE_TS, b.IS_DELETED, b.EFFECTIVE_DATE, b.END_DATE) IS NOT DISTINCT FROM row(se.JOB_ID, se.NAME, se.JOB_NUMBER, se.STATUS, se.COMPANY, se.COMPANY_NAME, se.RECORD_TYPE_NAME, se.OPEN_DATE, se.CLOSED_DATE, se.TARGETED_BILLING_DATE, se.BUDGETED_START_DATE, se.INTAKE_COMPLETED, se.INTAKE_COMPLETED_DATE, se.INVOICE_PAID_DATE, se.FEE_AMOUNT, se.FEE_TIER, se.SALARY_LOW, se.SALARY_MID, se.MINIMUM_PAY_RATE, se.MAXIMUM_PAY_RATE, se.FTE, se.DAYS_OPEN, se.COUNT_TOTAL_SUBMITTALS, se.COUNT_TOTAL_OFFERS, se.CITY, se.STATE_AREA, se.REGIONAL_AREA, se.INDUSTRY, se.JOB_OWNER, se.OWNER_ID, se.HIRING_MANAGER, se.CONTACT, se.COMPENSATION_COMMENTS, se.EXTERNAL_CHALLENGES, se.CREATED_BY_ID, se.CREATED_DATE_DT, se.CREATED_DATE_TS, se.LAST_MODIFIED_BY_ID, se.LAST_MODIFIED_DATE_DT, se.LAST_MODIFIED_DATE_TS, se.IS_DELETED, se.EFFECTIVE_DATE, se.END_DATE)
         THEN se.new_end ELSE b.END_DATE END AS END_DATE)
FROM before b LEFT JOIN seed_end se ON b.JOB_ID = se.JOB_ID
UNION ALL
SELECT JOB_ID, NAME, JOB_NUMBER, STATUS, COMPANY, COMPANY_NAME, RECORD_TYPE_NAME, OPEN_DATE, CLOSED_DATE, TARGETED_BILLING_DATE, BUDGETED_START_DATE, INTAKE_COMPLETED, INTAKE_COMPLETED_DATE, INVOICE_PAID_DATE, FEE_AMOUNT, FEE_TIER, SALARY_LOW, SALARY_MID, MINIMUM_PAY_RATE, MAXIMUM_PAY_RATE, FTE, DAYS_OPEN, COUNT_TOTAL_SUBMITTALS, COUNT_TOTAL_OFFERS, CITY, STATE_AREA, REGIONAL_AREA, INDUSTRY, JOB_OWNER, OWNER_ID, HIRING_MANAGER, CONTACT, COMPENSATION_COMMENTS, EXTERNAL_CHALLENGES, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, LAST_MODIFIED_BY_ID, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, IS_DELETED, d, new_end FROM ver WHERE NOT is_seed
