-- First placements load on 2025-01-02: each key's latest record modified before 2025-01-02 05:00Z, one open version.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn
    FROM placement_extracts WHERE LastModifiedDate < epoch_ms(TIMESTAMP '2025-01-02 05:00:00')
)
SELECT
    "Id" AS PLACEMENT_ID,
    "Name" AS PLACEMENT,
    "Job__c" AS JOB,
    "Account__c" AS COMPANY,
    "Person_Placed__c" AS PERSON_PLACED,
    "Candidate_Full_Name__c" AS CANDIDATE_FULL_NAME,
    "Billing_Term__c" AS BILLING_TERM,
    "Fee_Tier__c" AS FEE_TIER,
    CAST("Fee_Amount__c" AS DOUBLE) AS FEE_AMOUNT,
    CAST("Fee_Percentage__c" AS DOUBLE) AS ACTUAL_FEE_PERCENTAGE,
    CAST("Salary__c" AS DOUBLE) AS SALARY,
    CAST("Bill_Rate__c" AS DOUBLE) AS BILL_RATE,
    CAST("Pay_Rate__c" AS DOUBLE) AS PAY_RATE,
    coalesce(CASE WHEN regexp_full_match("Booking_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime("Booking_Date__c", '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match("Booking_Date__c", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime("Booking_Date__c", '%m/%d/%Y')::DATE END,
           CASE WHEN regexp_full_match("Booking_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime("Booking_Date__c", '%Y-%m-%d %H:%M:%S.%g')::DATE END) AS BILLING_DATE,
    coalesce(CASE WHEN regexp_full_match("End_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime("End_Date__c", '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match("End_Date__c", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime("End_Date__c", '%m/%d/%Y')::DATE END,
           CASE WHEN regexp_full_match("End_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime("End_Date__c", '%Y-%m-%d %H:%M:%S.%g')::DATE END) AS ASSIGNMENT_END_DATE,
    CAST("Assignment_Ended__c" AS BOOLEAN) AS ASSIGNMENT_ENDED,
    CAST("Falloff__c" AS BOOLEAN) AS FALLOFF,
    "Fall_Off_Reason__c" AS FALLOFF_REASON,
    CAST("Approved_for_Billing__c" AS BOOLEAN) AS APPROVED_FOR_BILLING,
    "Billing_Notes__c" AS BILLING_NOTES,
    "Job_Credit__c" AS RECRUITER_CREDIT,
    "Candidate_Credit__c" AS CANDIDATE_CREDIT,
    "CreatedById" AS CREATED_BY_ID,
    CAST((epoch_ms("CreatedDate" - "CreatedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS DATE) AS CREATED_DATE_DT,
    (epoch_ms("CreatedDate" - "CreatedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS CREATED_DATE_TS,
    "LastModifiedById" AS LAST_MODIFIED_BY_ID,
    CAST((epoch_ms("LastModifiedDate" - "LastModifiedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS DATE) AS LAST_MODIFIED_DATE_DT,
    (epoch_ms("LastModifiedDate" - "LastModifiedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS LAST_MODIFIED_DATE_TS,
    CAST("IsDeleted" AS BOOLEAN) AS IS_DELETED,
    DATE '2025-01-02' AS EFFECTIVE_DATE, DATE '9999-12-31' AS END_DATE
FROM ranked WHERE rn = 1
