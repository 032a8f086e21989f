-- Every tracked column that changed for the jobs changed on 2025-03-04, old and new values as text.
WITH win AS (
    SELECT * FROM job_extracts
    WHERE LastModifiedDate >= epoch_ms(TIMESTAMP '2025-03-03 05:00:00') AND LastModifiedDate < epoch_ms(TIMESTAMP '2025-03-04 05:00:00')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn FROM win
), batch AS (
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
    FROM ranked WHERE rn = 1
), openv AS (
    SELECT * FROM job_versions WHERE END_DATE = DATE '9999-12-31'
), cur AS (
    SELECT * EXCLUDE (rn_open) FROM (
        SELECT *, row_number() OVER (PARTITION BY JOB_ID ORDER BY EFFECTIVE_DATE DESC, NAME DESC NULLS LAST, JOB_NUMBER DESC NULLS LAST, STATUS DESC NULLS LAST, COMPANY DESC NULLS LAST, COMPANY_NAME DESC NULLS LAST, RECORD_TYPE_NAME DESC NULLS LAST, OPEN_DATE DESC NULLS LAST, CLOSED_DATE DESC NULLS LAST, TARGETED_BILLING_DATE DESC NULLS LAST, BUDGETED_START_DATE DESC NULLS LAST, INTAKE_COMPLETED DESC NULLS LAST, INTAKE_COMPLETED_DATE DESC NULLS LAST, INVOICE_PAID_DATE DESC NULLS LAST, FEE_AMOUNT DESC NULLS LAST, FEE_TIER DESC NULLS LAST, SALARY_LOW DESC NULLS LAST, SALARY_MID DESC NULLS LAST, MINIMUM_PAY_RATE DESC NULLS LAST, MAXIMUM_PAY_RATE DESC NULLS LAST, FTE DESC NULLS LAST, DAYS_OPEN DESC NULLS LAST, COUNT_TOTAL_SUBMITTALS DESC NULLS LAST, COUNT_TOTAL_OFFERS DESC NULLS LAST, CITY DESC NULLS LAST, STATE_AREA DESC NULLS LAST, REGIONAL_AREA DESC NULLS LAST, INDUSTRY DESC NULLS LAST, JOB_OWNER DESC NULLS LAST, OWNER_ID DESC NULLS LAST, HIRING_MANAGER DESC NULLS LAST, CONTACT DESC NULLS LAST, COMPENSATION_COMMENTS DESC NULLS LAST, EXTERNAL_CHALLENGES DESC NULLS LAST, CREATED_BY_ID DESC NULLS LAST, CREATED_DATE_DT DESC NULLS LAST, CREATED_DATE_TS DESC NULLS LAST, LAST_MODIFIED_BY_ID DESC NULLS LAST, LAST_MODIFIED_DATE_DT DESC NULLS LAST, LAST_MODIFIED_DATE_TS DESC NULLS LAST, IS_DELETED DESC NULLS LAST) AS rn_open FROM openv
    ) WHERE rn_open = 1
), lab AS (
    SELECT b.*, c.EFFECTIVE_DATE AS open_start,
           CASE WHEN c.JOB_ID IS NULL THEN 'new'
                WHEN row(b.NAME, b.JOB_NUMBER, b.STATUS, b.COMPANY, b.COMPANY_NAME, b.RECORD_TYPE_NAME, b.OPEN_DATE, b.CLOSED_DATE, b.TARGETED_BILLING_DATE, b.BUDGETED_START_DATE, b.INTAKE_COMPLETED, b.INTAKE_COMPLETED_DATE, b.INVOICE_PAID_DATE, b.FEE_AMOUNT, b.FEE_TIER, b.SALARY_LOW, b.SALARY_MID, b.MINIMUM_PAY_RATE, b.MAXIMUM_PAY_RATE, b.FTE, b.COUNT_TOTAL_SUBMITTALS, b.COUNT_TOTAL_OFFERS, b.CITY, b.STATE_AREA, b.REGIONAL_AREA, b.INDUSTRY, b.JOB_OWNER, b.OWNER_ID, b.HIRING_MANAGER, b.CONTACT, b.COMPENSATION_COMMENTS, b.EXTERNAL_CHALLENGES, b.CREATED_BY_ID, b.CREATED_DATE_DT, b.CREATED_DATE_TS, b.IS_DELETED) IS NOT DISTINCT FROM row(c.NAME, c.JOB_NUMBER, c.STATUS, c.COMPANY, c.COMPANY_NAME, c.RECORD_TYPE_NAME, c.OPEN_DATE, c.CLOSED_DATE, c.TARGETED_BILLING_DATE, c.BUDGETED_START_DATE, c.INTAKE_COMPLETED, c.INTAKE_COMPLETED_DATE, c.INVOICE_PAID_DATE, c.FEE_AMOUNT, c.FEE_TIER, c.SALARY_LOW, c.SALARY_MID, c.MINIMUM_PAY_RATE, c.MAXIMUM_PAY_RATE, c.FTE, c.COUNT_TOTAL_SUBMITTALS, c.COUNT_TOTAL_OFFERS, c.CITY, c.STATE_AREA, c.REGIONAL_AREA, c.INDUSTRY, c.JOB_OWNER, c.OWNER_ID, c.HIRING_MANAGER, c.CONTACT, c.COMPENSATION_COMMENTS, c.EXTERNAL_CHALLENGES, c.CREATED_BY_ID, c.CREATED_DATE_DT, c.CREATED_DATE_TS, c.IS_DELETED) THEN 'unchanged'
                ELSE 'changed' END AS CHANGE_TYPE
    FROM batch b LEFT JOIN cur c ON b.JOB_ID = c.JOB_ID
), marked AS (
    SELECT v.*, (l.JOB_ID IS NOT NULL AND v.END_DATE = DATE '9999-12-31' AND EXISTS (SELECT 1 FROM cur c WHERE c.JOB_ID = v.JOB_ID AND c IS NOT DISTINCT FROM v)) AS hit
    FROM job_versions v LEFT JOIN (SELECT JOB_ID, open_start FROM lab WHERE CHANGE_TYPE = 'changed') l ON v.JOB_ID = l.JOB_ID
)
, pairs AS (
    SELECT b, c AS o FROM lab b JOIN cur c ON b.JOB_ID = c.JOB_ID WHERE b.CHANGE_TYPE = 'changed'
), diffs AS (
    SELECT b.JOB_ID, 'NAME' AS COLUMN_NAME, o.NAME AS OLD_VALUE, b.NAME AS NEW_VALUE FROM pairs WHERE b.NAME IS DISTINCT FROM o.NAME
    UNION ALL
    SELECT b.JOB_ID, 'JOB_NUMBER' AS COLUMN_NAME, o.JOB_NUMBER AS OLD_VALUE, b.JOB_NUMBER AS NEW_VALUE FROM pairs WHERE b.JOB_NUMBER IS DISTINCT FROM o.JOB_NUMBER
    UNION ALL
    SELECT b.JOB_ID, 'STATUS' AS COLUMN_NAME, o.STATUS AS OLD_VALUE, b.STATUS AS NEW_VALUE FROM pairs WHERE b.STATUS IS DISTINCT FROM o.STATUS
    UNION ALL
    SELECT b.JOB_ID, 'COMPANY' AS COLUMN_NAME, o.COMPANY AS OLD_VALUE, b.COMPANY AS NEW_VALUE FROM pairs WHERE b.COMPANY IS DISTINCT FROM o.COMPANY
    UNION ALL
    SELECT b.JOB_ID, 'COMPANY_NAME' AS COLUMN_NAME, o.COMPANY_NAME AS OLD_VALUE, b.COMPANY_NAME AS NEW_VALUE FROM pairs WHERE b.COMPANY_NAME IS DISTINCT FROM o.COMPANY_NAME
    UNION ALL
    SELECT b.JOB_ID, 'RECORD_TYPE_NAME' AS COLUMN_NAME, o.RECORD_TYPE_NAME AS OLD_VALUE, b.RECORD_TYPE_NAME AS NEW_VALUE FROM pairs WHERE b.RECORD_TYPE_NAME IS DISTINCT FROM o.RECORD_TYPE_NAME
    UNION ALL
    SELECT b.JOB_ID, 'OPEN_DATE' AS COLUMN_NAME, strftime(o.OPEN_DATE, '%Y-%m-%d') AS OLD_VALUE, strftime(b.OPEN_DATE, '%Y-%m-%d') AS NEW_VALUE FROM pairs WHERE b.OPEN_DATE IS DISTINCT FROM o.OPEN_DATE
    UNION ALL
    SELECT b.JOB_ID, 'CLOSED_DATE' AS COLUMN_NAME, strftime(o.CLOSED_DATE, '%Y-%m-%d') AS OLD_VALUE, strftime(b.CLOSED_DATE, '%Y-%m-%d') AS NEW_VALUE FROM pairs WHERE b.CLOSED_DATE IS DISTINCT FROM o.CLOSED_DATE
    UNION ALL
    SELECT b.JOB_ID, 'TARGETED_BILLING_DATE' AS COLUMN_NAME, strftime(o.TARGETED_BILLING_DATE, '%Y-%m-%d') AS OLD_VALUE, strftime(b.TARGETED_BILLING_DATE, '%Y-%m-%d') AS NEW_VALUE FROM pairs WHERE b.TARGETED_BILLING_DATE IS DISTINCT FROM o.TARGETED_BILLING_DATE
    UNION ALL
    SELECT b.JOB_ID, 'BUDGETED_START_DATE' AS COLUMN_NAME, strftime(o.BUDGETED_START_DATE, '%Y-%m-%d') AS OLD_VALUE, strftime(b.BUDGETED_START_DATE, '%Y-%m-%d') AS NEW_VALUE FROM pairs WHERE b.BUDGETED_START_DATE IS DISTINCT FROM o.BUDGETED_START_DATE
    UNION ALL
    SELECT b.JOB_ID, 'INTAKE_COMPLETED' AS COLUMN_NAME, CASE WHEN o.INTAKE_COMPLETED THEN 'true' WHEN NOT o.INTAKE_COMPLETED THEN 'false' END AS OLD_VALUE, CASE WHEN b.INTAKE_COMPLETED THEN 'true' WHEN NOT b.INTAKE_COMPLETED THEN 'false' END AS NEW_VALUE FROM pairs WHERE b.INTAKE_COMPLETED IS DISTINCT FROM o.INTAKE_COMPLETED
    UNION ALL
    SELECT b.JOB_ID, 'INTAKE_COMPLETED_DATE' AS COLUMN_NAME, strftime(o.INTAKE_COMPLETED_DATE, '%Y-%m-%d') AS OLD_VALUE, strftime(b.INTAKE_COMPLETED_DATE, '%Y-%m-%d') AS NEW_VALUE FROM pairs WHERE b.INTAKE_COMPLETED_DATE IS DISTINCT FROM o.INTAKE_COMPLETED_DATE
    UNION ALL
    SELECT b.JOB_ID, 'INVOICE_PAID_DATE' AS COLUMN_NAME, strftime(o.INVOICE_PAID_DATE, '%Y-%m-%d') AS OLD_VALUE, strftime(b.INVOICE_PAID_DATE, '%Y-%m-%d') AS NEW_VALUE FROM pairs WHERE b.INVOICE_PAID_DATE IS DISTINCT FROM o.INVOICE_PAID_DATE
    UNION ALL
    SELECT b.JOB_ID, 'FEE_AMOUNT' AS COLUMN_NAME, regexp_replace(CAST(o.FEE_AMOUNT AS VARCHAR), '[.]0$', '') AS OLD_VALUE, regexp_replace(CAST(b.FEE_AMOUNT AS VARCHAR), '[.]0$', '') AS NEW_VALUE FROM pairs WHERE b.FEE_AMOUNT IS DISTINCT FROM o.FEE_AMOUNT
    UNION ALL
    SELECT b.JOB_ID, 'FEE_TIER' AS COLUMN_NAME, o.FEE_TIER AS OLD_VALUE, b.FEE_TIER AS NEW_VALUE FROM pairs WHERE b.FEE_TIER IS DISTINCT FROM o.FEE_TIER
    UNION ALL
    SELECT b.JOB_ID, 'SALARY_LOW' AS COLUMN_NAME, regexp_replace(CAST(o.SALARY_LOW AS VARCHAR), '[.]0$', '') AS OLD_VALUE, regexp_replace(CAST(b.SALARY_LOW AS VARCHAR), '[.]0$', '') AS NEW_VALUE FROM pairs WHERE b.SALARY_LOW IS DISTINCT FROM o.SALARY_LOW
    UNION ALL
    SELECT b.JOB_ID, 'SALARY_MID' AS COLUMN_NAME, regexp_replace(CAST(o.SALARY_MID AS VARCHAR), '[.]0$', '') AS OLD_VALUE, regexp_replace(CAST(b.SALARY_MID AS VARCHAR), '[.]0$', '') AS NEW_VALUE FROM pairs WHERE b.SALARY_MID IS DISTINCT FROM o.SALARY_MID
    UNION ALL
    SELECT b.JOB_ID, 'MINIMUM_PAY_RATE' AS COLUMN_NAME, regexp_replace(CAST(o.MINIMUM_PAY_RATE AS VARCHAR), '[.]0$', '') AS OLD_VALUE, regexp_replace(CAST(b.MINIMUM_PAY_RATE AS VARCHAR), '[.]0$', '') AS NEW_VALUE FROM pairs WHERE b.MINIMUM_PAY_RATE IS DISTINCT FROM o.MINIMUM_PAY_RATE
    UNION ALL
    SELECT b.JOB_ID, 'MAXIMUM_PAY_RATE' AS COLUMN_NAME, regexp_replace(CAST(o.MAXIMUM_PAY_RATE AS VARCHAR), '[.]0$', '') AS OLD_VALUE, regexp_replace(CAST(b.MAXIMUM_PAY_RATE AS VARCHAR), '[.]0$', '') AS NEW_VALUE FROM pairs WHERE b.MAXIMUM_PAY_RATE IS DISTINCT FROM o.MAXIMUM_PAY_RATE
    UNION ALL
    SELECT b.JOB_ID, 'FTE' AS COLUMN_NAME, regexp_replace(CAST(o.FTE AS VARCHAR), '[.]0$', '') AS OLD_VALUE, regexp_replace(CAST(b.FTE AS VARCHAR), '[.]0$', '') AS NEW_VALUE FROM pairs WHERE b.FTE IS DISTINCT FROM o.FTE
    UNION ALL
    SELECT b.JOB_ID, 'COUNT_TOTAL_SUBMITTALS' AS COLUMN_NAME, regexp_replace(CAST(o.COUNT_TOTAL_SUBMITTALS AS VARCHAR), '[.]0$', '') AS OLD_VALUE, regexp_replace(CAST(b.COUNT_TOTAL_SUBMITTALS AS VARCHAR), '[.]0$', '') AS NEW_VALUE FROM pairs WHERE b.COUNT_TOTAL_SUBMITTALS IS DISTINCT FROM o.COUNT_TOTAL_SUBMITTALS
    UNION ALL
    SELECT b.JOB_ID, 'COUNT_TOTAL_OFFERS' AS COLUMN_NAME, regexp_replace(CAST(o.COUNT_TOTAL_OFFERS AS VARCHAR), '[.]0$', '') AS OLD_VALUE, regexp_replace(CAST(b.COUNT_TOTAL_OFFERS AS VARCHAR), '[.]0$', '') AS NEW_VALUE FROM pairs WHERE b.COUNT_TOTAL_OFFERS IS DISTINCT FROM o.COUNT_TOTAL_OFFERS
    UNION ALL
    SELECT b.JOB_ID, 'CITY' AS COLUMN_NAME, o.CITY AS OLD_VALUE, b.CITY AS NEW_VALUE FROM pairs WHERE b.CITY IS DISTINCT FROM o.CITY
    UNION ALL
    SELECT b.JOB_ID, 'STATE_AREA' AS COLUMN_NAME, o.STATE_AREA AS OLD_VALUE, b.STATE_AREA AS NEW_VALUE FROM pairs WHERE b.STATE_AREA IS DISTINCT FROM o.STATE_AREA
    UNION ALL
    SELECT b.JOB_ID, 'REGIONAL_AREA' AS COLUMN_NAME, o.REGIONAL_AREA AS OLD_VALUE, b.REGIONAL_AREA AS NEW_VALUE FROM pairs WHERE b.REGIONAL_AREA IS DISTINCT FROM o.REGIONAL_AREA
    UNION ALL
    SELECT b.JOB_ID, 'INDUSTRY' AS COLUMN_NAME, o.INDUSTRY AS OLD_VALUE, b.INDUSTRY AS NEW_VALUE FROM pairs WHERE b.INDUSTRY IS DISTINCT FROM o.INDUSTRY
    UNION ALL
    SELECT b.JOB_ID, 'JOB_OWNER' AS COLUMN_NAME, o.JOB_OWNER AS OLD_VALUE, b.JOB_OWNER AS NEW_VALUE FROM pairs WHERE b.JOB_OWNER IS DISTINCT FROM o.JOB_OWNER
    UNION ALL
    SELECT b.JOB_ID, 'OWNER_ID' AS COLUMN_NAME, o.OWNER_ID AS OLD_VALUE, b.OWNER_ID AS NEW_VALUE FROM pairs WHERE b.OWNER_ID IS DISTINCT FROM o.OWNER_ID
    UNION ALL
    SELECT b.JOB_ID, 'HIRING_MANAGER' AS COLUMN_NAME, o.HIRING_MANAGER AS OLD_VALUE, b.HIRING_MANAGER AS NEW_VALUE FROM pairs WHERE b.HIRING_MANAGER IS DISTINCT FROM o.HIRING_MANAGER
    UNION ALL
    SELECT b.JOB_ID, 'CONTACT' AS COLUMN_NAME, o.CONTACT AS OLD_VALUE, b.CONTACT AS NEW_VALUE FROM pairs WHERE b.CONTACT IS DISTINCT FROM o.CONTACT
    UNION ALL
    SELECT b.JOB_ID, 'COMPENSATION_COMMENTS' AS COLUMN_NAME, o.COMPENSATION_COMMENTS AS OLD_VALUE, b.COMPENSATION_COMMENTS AS NEW_VALUE FROM pairs WHERE b.COMPENSATION_COMMENTS IS DISTINCT FROM o.COMPENSATION_COMMENTS
    UNION ALL
    SELECT b.JOB_ID, 'EXTERNAL_CHALLENGES' AS COLUMN_NAME, o.EXTERNAL_CHALLENGES AS OLD_VALUE, b.EXTERNAL_CHALLENGES AS NEW_VALUE FROM pairs WHERE b.EXTERNAL_CHALLENGES IS DISTINCT FROM o.EXTERNAL_CHALLENGES
    UNION ALL
    SELECT b.JOB_ID, 'CREATED_BY_ID' AS COLUMN_NAME, o.CREATED_BY_ID AS OLD_VALUE, b.CREATED_BY_ID AS NEW_VALUE FROM pairs WHERE b.CREATED_BY_ID IS DISTINCT FROM o.CREATED_BY_ID
    UNION ALL
    SELECT b.JOB_ID, 'CREATED_DATE_DT' AS COLUMN_NAME, strftime(o.CREATED_DATE_DT, '%Y-%m-%d') AS OLD_VALUE, strftime(b.CREATED_DATE_DT, '%Y-%m-%d') AS NEW_VALUE FROM pairs WHERE b.CREATED_DATE_DT IS DISTINCT FROM o.CREATED_DATE_DT
    UNION ALL
    SELECT b.JOB_ID, 'CREATED_DATE_TS' AS COLUMN_NAME, strftime(o.CREATED_DATE_TS, '%Y-%m-%d %H:%M:%S') AS OLD_VALUE, strftime(b.CREATED_DATE_TS, '%Y-%m-%d %H:%M:%S') AS NEW_VALUE FROM pairs WHERE b.CREATED_DATE_TS IS DISTINCT FROM o.CREATED_DATE_TS
    UNION ALL
    SELECT b.JOB_ID, 'IS_DELETED' AS COLUMN_NAME, CASE WHEN o.IS_DELETED THEN 'true' WHEN NOT o.IS_DELETED THEN 'false' END AS OLD_VALUE, CASE WHEN b.IS_DELETED THEN 'true' WHEN NOT b.IS_DELETED THEN 'false' END AS NEW_VALUE FROM pairs WHERE b.IS_DELETED IS DISTINCT FROM o.IS_DELETED
)
SELECT JOB_ID, COLUMN_NAME, OLD_VALUE, NEW_VALUE,
       CASE WHEN COLUMN_NAME LIKE '%DATE%' THEN 'possible' ELSE 'definite' END AS SEVERITY
FROM diffs
