-- Placements history after the daily load of run date 2025-03-04.
WITH win AS (
    SELECT * FROM placement_extracts
    WHERE LastModifiedDate >= epoch_ms(TIMESTAMP '2025-03-03 05:00:00') AND LastModifiedDate < epoch_ms(TIMESTAMP '2025-03-04 05:00:00')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn FROM win
), batch AS (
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
        CAST("IsDeleted" AS BOOLEAN) AS IS_DELETED
    FROM ranked WHERE rn = 1
), openv AS (
    SELECT * FROM placement_versions WHERE END_DATE = DATE '9999-12-31'
), cur AS (
    SELECT * EXCLUDE (rn_open) FROM (
        SELECT *, row_number() OVER (PARTITION BY PLACEMENT_ID ORDER BY EFFECTIVE_DATE DESC, PLACEMENT DESC NULLS LAST, JOB DESC NULLS LAST, COMPANY DESC NULLS LAST, PERSON_PLACED DESC NULLS LAST, CANDIDATE_FULL_NAME DESC NULLS LAST, BILLING_TERM DESC NULLS LAST, FEE_TIER DESC NULLS LAST, FEE_AMOUNT DESC NULLS LAST, ACTUAL_FEE_PERCENTAGE DESC NULLS LAST, SALARY DESC NULLS LAST, BILL_RATE DESC NULLS LAST, PAY_RATE DESC NULLS LAST, BILLING_DATE DESC NULLS LAST, ASSIGNMENT_END_DATE DESC NULLS LAST, ASSIGNMENT_ENDED DESC NULLS LAST, FALLOFF DESC NULLS LAST, FALLOFF_REASON DESC NULLS LAST, APPROVED_FOR_BILLING DESC NULLS LAST, BILLING_NOTES DESC NULLS LAST, RECRUITER_CREDIT DESC NULLS LAST, CANDIDATE_CREDIT DESC NULLS LAST, CREATED_BY_ID DESC NULLS LAST, CREATED_DATE_DT DESC NULLS LAST, CREATED_DATE_TS DESC NULLS LAST, LAST_MODIFIED_BY_ID DESC NULLS LAST, LAST_MODIFIED_DATE_DT DESC NULLS LAST, LAST_MODIFIED_DATE_TS DESC NULLS LAST, IS_DELETED DESC NULLS LAST) AS rn_open FROM openv
    ) WHERE rn_open = 1
), lab AS (
    SELECT b.*, c.EFFECTIVE_DATE AS open_start,
           CASE WHEN c.PLACEMENT_ID IS NULL THEN 'new'
                WHEN row(b.PLACEMENT, b.JOB, b.COMPANY, b.PERSON_PLACED, b.CANDIDATE_FULL_NAME, b.BILLING_TERM, b.FEE_TIER, b.FEE_AMOUNT, b.ACTUAL_FEE_PERCENTAGE, b.SALARY, b.BILL_RATE, b.PAY_RATE, b.BILLING_DATE, b.ASSIGNMENT_END_DATE, b.ASSIGNMENT_ENDED, b.FALLOFF, b.FALLOFF_REASON, b.APPROVED_FOR_BILLING, b.BILLING_NOTES, b.RECRUITER_CREDIT, b.CANDIDATE_CREDIT, b.CREATED_BY_ID, b.CREATED_DATE_DT, b.CREATED_DATE_TS, b.IS_DELETED) IS NOT DISTINCT FROM row(c.PLACEMENT, c.JOB, c.COMPANY, c.PERSON_PLACED, c.CANDIDATE_FULL_NAME, c.BILLING_TERM, c.FEE_TIER, c.FEE_AMOUNT, c.ACTUAL_FEE_PERCENTAGE, c.SALARY, c.BILL_RATE, c.PAY_RATE, c.BILLING_DATE, c.ASSIGNMENT_END_DATE, c.ASSIGNMENT_ENDED, c.FALLOFF, c.FALLOFF_REASON, c.APPROVED_FOR_BILLING, c.BILLING_NOTES, c.RECRUITER_CREDIT, c.CANDIDATE_CREDIT, c.CREATED_BY_ID, c.CREATED_DATE_DT, c.CREATED_DATE_TS, c.IS_DELETED) THEN 'unchanged'
                ELSE 'changed' END AS CHANGE_TYPE
    FROM batch b LEFT JOIN cur c ON b.PLACEMENT_ID = c.PLACEMENT_ID
), marked AS (
    SELECT v.*, (l.PLACEMENT_ID IS NOT NULL AND v.END_DATE = DATE '9999-12-31' AND EXISTS (SELECT 1 FROM cur c WHERE c.PLACEMENT_ID = v.PLACEMENT_ID AND c IS NOT DISTINCT FROM v)) AS hit
    FROM placement_versions v LEFT JOIN (SELECT PLACEMENT_ID, open_start FROM lab WHERE CHANGE_TYPE = 'changed') l ON v.PLACEMENT_ID = l.PLACEMENT_ID
)
SELECT * EXCLUDE (hit) REPLACE (CASE WHEN hit THEN DATE '2025-03-03' ELSE END_DATE END AS END_DATE)
FROM marked WHERE NOT (hit AND EFFECTIVE_DATE = DATE '2025-03-04')
UNION ALL
SELECT PLACEMENT_ID, PLACEMENT, JOB, COMPANY, PERSON_PLACED, CANDIDATE_FULL_NAME, BILLING_TERM, FEE_TIER, FEE_AMOUNT, ACTUAL_FEE_PERCENTAGE, SALARY, BILL_RATE, PAY_RATE, BILLING_DATE, ASSIGNMENT_END_DATE, ASSIGNMENT_ENDED, FALLOFF, FALLOFF_REASON, APPROVED_FOR_BILLING, BILLING_NOTES, RECRUITER_CREDIT, CANDIDATE_CREDIT, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, LAST_MODIFIED_BY_ID, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, IS_DELETED, DATE '2025-03-04', DATE '9999-12-31' FROM lab WHERE CHANGE_TYPE IN ('new', 'changed')
