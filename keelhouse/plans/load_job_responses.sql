-- The newest record of each job in the sound responses, conformed.
WITH lists AS (
    SELECT response_id, landed_at, CAST(body AS JSON) AS body FROM job_responses
    WHERE json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
), elements AS (
    SELECT response_id, landed_at, unnest(json_extract(body, '$[*]')) AS r, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS place FROM lists
), sound AS (
    SELECT * FROM elements
    WHERE response_id NOT IN (SELECT response_id FROM elements WHERE json_type(r) <> 'OBJECT' OR (r->>'Id') IS NULL)
), records AS (
    SELECT response_id, landed_at, place,
           r->>'Id' AS "Id",
           r->>'Name' AS "Name",
           r->>'Job_Number__c' AS "Job_Number__c",
           r->>'Status__c' AS "Status__c",
           r->>'Account__c' AS "Account__c",
           r->>'Account_Name__c' AS "Account_Name__c",
           r->>'Record_Type_Name__c' AS "Record_Type_Name__c",
           r->>'Open_Date__c' AS "Open_Date__c",
           r->>'Closed_Date__c' AS "Closed_Date__c",
           r->>'Targeted_Billing_Date__c' AS "Targeted_Billing_Date__c",
           r->>'Budgeted_Start_Date__c' AS "Budgeted_Start_Date__c",
           CAST(r->>'Intake_Completed__c' AS BOOLEAN) AS "Intake_Completed__c",
           CAST(CAST(r->>'Intake_Completed_Date__c' AS DOUBLE) AS BIGINT) AS "Intake_Completed_Date__c",
           CAST(CAST(r->>'Invoice_Paid_Date__c' AS DOUBLE) AS BIGINT) AS "Invoice_Paid_Date__c",
           CAST(r->>'Fee_Amount__c' AS DOUBLE) AS "Fee_Amount__c",
           r->>'Fee_Tier__c' AS "Fee_Tier__c",
           CAST(r->>'Salary_Low__c' AS DOUBLE) AS "Salary_Low__c",
           CAST(r->>'Salary_High__c' AS DOUBLE) AS "Salary_High__c",
           CAST(r->>'Minimum_Pay_Rate__c' AS DOUBLE) AS "Minimum_Pay_Rate__c",
           CAST(r->>'Maximum_Pay_Rate__c' AS DOUBLE) AS "Maximum_Pay_Rate__c",
           CAST(r->>'FTE__c' AS DOUBLE) AS "FTE__c",
           CAST(r->>'Days_Open__c' AS DOUBLE) AS "Days_Open__c",
           CAST(r->>'Total_Submittals__c' AS DOUBLE) AS "Total_Submittals__c",
           CAST(r->>'Total_Offers2__c' AS DOUBLE) AS "Total_Offers2__c",
           r->>'City__c' AS "City__c",
           r->>'State_Area__c' AS "State_Area__c",
           r->>'Regional_Area__c' AS "Regional_Area__c",
           r->>'Industry__c' AS "Industry__c",
           r->>'Job_Owner__c' AS "Job_Owner__c",
           r->>'OwnerId' AS "OwnerId",
           r->>'Hiring_Manager__c' AS "Hiring_Manager__c",
           r->>'Contact__c' AS "Contact__c",
           r->>'Compensation_Comments__c' AS "Compensation_Comments__c",
           r->>'Challenges_External__c' AS "Challenges_External__c",
           r->>'CreatedById' AS "CreatedById",
           CAST(CAST(r->>'CreatedDate' AS DOUBLE) AS BIGINT) AS "CreatedDate",
           r->>'LastModifiedById' AS "LastModifiedById",
           CAST(CAST(r->>'LastModifiedDate' AS DOUBLE) AS BIGINT) AS "LastModifiedDate",
           CAST(r->>'IsDeleted' AS BOOLEAN) AS "IsDeleted"
    FROM sound
), newest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY "Id" ORDER BY "LastModifiedDate" DESC NULLS LAST, landed_at DESC, response_id DESC, place DESC) = 1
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
    CAST("IsDeleted" AS BOOLEAN) AS IS_DELETED
FROM newest
