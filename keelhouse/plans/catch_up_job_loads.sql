-- Jobs history after the daily loads of every run date from 2025-01-02 to 2025-07-01, in order.
WITH openv AS (
    SELECT * FROM job_versions WHERE END_DATE = DATE '9999-12-31'
), cur AS (
    SELECT * EXCLUDE (rn_open) FROM (
        SELECT *, row_number() OVER (PARTITION BY JOB_ID ORDER BY EFFECTIVE_DATE DESC, NAME DESC NULLS LAST, JOB_NUMBER DESC NULLS LAST, STATUS DESC NULLS LAST, COMPANY DESC NULLS LAST, COMPANY_NAME DESC NULLS LAST, RECORD_TYPE_NAME DESC NULLS LAST, OPEN_DATE DESC NULLS LAST, CLOSED_DATE DESC NULLS LAST, TARGETED_BILLING_DATE DESC NULLS LAST, BUDGETED_START_DATE DESC NULLS LAST, INTAKE_COMPLETED DESC NULLS LAST, INTAKE_COMPLETED_DATE DESC NULLS LAST, INVOICE_PAID_DATE DESC NULLS LAST, FEE_AMOUNT DESC NULLS LAST, FEE_TIER DESC NULLS LAST, SALARY_LOW DESC NULLS LAST, SALARY_MID DESC NULLS LAST, MINIMUM_PAY_RATE DESC NULLS LAST, MAXIMUM_PAY_RATE DESC NULLS LAST, FTE DESC NULLS LAST, DAYS_OPEN DESC NULLS LAST, COUNT_TOTAL_SUBMITTALS DESC NULLS LAST, COUNT_TOTAL_OFFERS DESC NULLS LAST, CITY DESC NULLS LAST, STATE_AREA DESC NULLS LAST, REGIONAL_AREA DESC NULLS LAST, INDUSTRY DESC NULLS LAST, JOB_OWNER DESC NULLS LAST, OWNER_ID DESC NULLS LAST, HIRING_MANAGER DESC NULLS LAST, CONTACT DESC NULLS LAST, COMPENSATION_COMMENTS DESC NULLS LAST, EXTERNAL_CHALLENGES DESC NULLS LAST, CREATED_BY_ID DESC NULLS LAST, CREATED_DATE_DT DESC NULLS LAST, CREATED_DATE_TS DESC NULLS LAST, LAST_MODIFIED_BY_ID DESC NULLS LAST, LAST_MODIFIED_DATE_DT DESC NULLS LAST, LAST_MODIFIED_DATE_TS DESC NULLS LAST, IS_DELETED DESC NULLS LAST) AS rn_open FROM openv
    ) WHERE rn_open = 1
), raw AS (
    SELECT *, CAST(epoch_ms(LastModifiedDate - 18000000) AS DATE) + 1 AS load_day FROM job_extracts
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id, load_day ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn
    FROM raw WHERE load_day BETWEEN DATE '2025-01-02' AND DATE '2025-07-01'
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
), seq AS (
    SELECT JOB_ID, NAME, JOB_NUMBER, STATUS, COMPANY, COMPANY_NAME, RECORD_TYPE_NAME, OPEN_DATE, CLOSED_DATE, TARGETED_BILLING_DATE, BUDGETED_START_DATE, INTAKE_COMPLETED, INTAKE_COMPLETED_DATE, INVOICE_PAID_DATE, FEE_AMOUNT, FEE_TIER, SALARY_LOW, SALARY_MID, MINIMUM_PAY_RATE, MAXIMUM_PAY_RATE, FTE, DAYS_OPEN, COUNT_TOTAL_SUBMITTALS, COUNT_TOTAL_OFFERS, CITY, STATE_AREA, REGIONAL_AREA, INDUSTRY, JOB_OWNER, OWNER_ID, HIRING_MANAGER, CONTACT, COMPENSATION_COMMENTS, EXTERNAL_CHALLENGES, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, LAST_MODIFIED_BY_ID, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, IS_DELETED, EFFECTIVE_DATE AS d, true AS is_seed FROM cur WHERE JOB_ID IN (SELECT JOB_ID FROM days)
    UNION ALL
    SELECT JOB_ID, NAME, JOB_NUMBER, STATUS, COMPANY, COMPANY_NAME, RECORD_TYPE_NAME, OPEN_DATE, CLOSED_DATE, TARGETED_BILLING_DATE, BUDGETED_START_DATE, INTAKE_COMPLETED, INTAKE_COMPLETED_DATE, INVOICE_PAID_DATE, FEE_AMOUNT, FEE_TIER, SALARY_LOW, SALARY_MID, MINIMUM_PAY_RATE, MAXIMUM_PAY_RATE, FTE, DAYS_OPEN, COUNT_TOTAL_SUBMITTALS, COUNT_TOTAL_OFFERS, CITY, STATE_AREA, REGIONAL_AREA, INDUSTRY, JOB_OWNER, OWNER_ID, HIRING_MANAGER, CONTACT, COMPENSATION_COMMENTS, EXTERNAL_CHALLENGES, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, LAST_MODIFIED_BY_ID, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, IS_DELETED, load_day, false FROM days x
    WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.JOB_ID = x.JOB_ID AND c.EFFECTIVE_DATE >= x.load_day)
), cmp AS (
    SELECT *, lag(row(NAME, JOB_NUMBER, STATUS, COMPANY, COMPANY_NAME, RECORD_TYPE_NAME, OPEN_DATE, CLOSED_DATE, TARGETED_BILLING_DATE, BUDGETED_START_DATE, INTAKE_COMPLETED, INTAKE_COMPLETED_DATE, INVOICE_PAID_DATE, FEE_AMOUNT, FEE_TIER, SALARY_LOW, SALARY_MID, MINIMUM_PAY_RATE, MAXIMUM_PAY_RATE, FTE, COUNT_TOTAL_SUBMITTALS, COUNT_TOTAL_OFFERS, CITY, STATE_AREA, REGIONAL_AREA, INDUSTRY, JOB_OWNER, OWNER_ID, HIRING_MANAGER, CONTACT, COMPENSATION_COMMENTS, EXTERNAL_CHALLENGES, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, IS_DELETED)) OVER w AS prev, row(NAME, JOB_NUMBER, STATUS, COMPANY, COMPANY_NAME, RECORD_TYPE_NAME, OPEN_DATE, CLOSED_DATE, TARGETED_BILLING_DATE, BUDGETED_START_DATE, INTAKE_COMPLETED, INTAKE_COMPLETED_DATE, INVOICE_PAID_DATE, FEE_AMOUNT, FEE_TIER, SALARY_LOW, SALARY_MID, MINIMUM_PAY_RATE, MAXIMUM_PAY_RATE, FTE, COUNT_TOTAL_SUBMITTALS, COUNT_TOTAL_OFFERS, CITY, STATE_AREA, REGIONAL_AREA, INDUSTRY, JOB_OWNER, OWNER_ID, HIRING_MANAGER, CONTACT, COMPENSATION_COMMENTS, EXTERNAL_CHALLENGES, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, IS_DELETED) AS cur_row, row_number() OVER w AS k
    FROM seq WINDOW w AS (PARTITION BY JOB_ID ORDER BY d, is_seed DESC)
), lab AS (
    SELECT *, CASE WHEN is_seed THEN 'seed' WHEN k = 1 THEN 'new'
                   WHEN prev IS NOT DISTINCT FROM cur_row THEN 'unchanged' ELSE 'changed' END AS CHANGE_TYPE
    FROM cmp
), ver AS (
    SELECT *, coalesce(lead(d) OVER (PARTITION BY JOB_ID ORDER BY d, is_seed DESC) - 1, DATE '9999-12-31') AS new_end
    FROM lab WHERE CHANGE_TYPE <> 'unchanged'
)
, ends AS (
    SELECT JOB_ID, d AS s, new_end FROM ver WHERE CHANGE_TYPE = 'seed'
)
SELECT v.* REPLACE (CASE WHEN e.JOB_ID IS NOT NULL AND v.END_DATE = DATE '9999-12-31' AND EXISTS (SELECT 1 FROM cur c WHERE c.JOB_ID = v.JOB_ID AND c IS NOT DISTINCT FROM v)
                         THEN e.new_end ELSE v.END_DATE END AS END_DATE)
FROM job_versions v LEFT JOIN ends e ON v.JOB_ID = e.JOB_ID
UNION ALL
SELECT JOB_ID, NAME, JOB_NUMBER, STATUS, COMPANY, COMPANY_NAME, RECORD_TYPE_NAME, OPEN_DATE, CLOSED_DATE, TARGETED_BILLING_DATE, BUDGETED_START_DATE, INTAKE_COMPLETED, INTAKE_COMPLETED_DATE, INVOICE_PAID_DATE, FEE_AMOUNT, FEE_TIER, SALARY_LOW, SALARY_MID, MINIMUM_PAY_RATE, MAXIMUM_PAY_RATE, FTE, DAYS_OPEN, COUNT_TOTAL_SUBMITTALS, COUNT_TOTAL_OFFERS, CITY, STATE_AREA, REGIONAL_AREA, INDUSTRY, JOB_OWNER, OWNER_ID, HIRING_MANAGER, CONTACT, COMPENSATION_COMMENTS, EXTERNAL_CHALLENGES, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, LAST_MODIFIED_BY_ID, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, IS_DELETED, d AS EFFECTIVE_DATE, new_end AS END_DATE FROM ver WHERE CHANGE_TYPE IN ('new', 'changed')
