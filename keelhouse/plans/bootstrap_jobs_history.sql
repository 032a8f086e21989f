-- First jobs load on 2025-01-02: each key's latest record modified before 2025-01-02 05:00Z, one open version.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn
    FROM job_extracts WHERE LastModifiedDate < epoch_ms(TIMESTAMP '2025-01-02 05:00:00')
)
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
    DATE '2025-01-02' AS EFFECTIVE_DATE, DATE '9999-12-31' AS END_DATE
FROM ranked WHERE rn = 1
