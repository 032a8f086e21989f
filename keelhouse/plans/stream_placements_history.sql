-- Placements history after daily loads from 2025-01-02 to 2025-07-01 over the records that were not late.
WITH lx AS (
    SELECT Id, LastModifiedDate, landed_at, CAST(epoch_ms(LastModifiedDate - 18000000) AS DATE) + 1 AS ld FROM placement_extracts
), late AS (
    SELECT DISTINCT lx.Id, lx.LastModifiedDate, lx.landed_at FROM lx
    WHERE lx.ld <= (SELECT max(EFFECTIVE_DATE) FROM placement_versions v WHERE v.PLACEMENT_ID = lx.Id AND v.END_DATE = DATE '9999-12-31') OR EXISTS (SELECT 1 FROM lx y WHERE y.Id = lx.Id AND y.landed_at < lx.landed_at AND y.ld > lx.ld)
)
, openv AS (
    SELECT * FROM placement_versions WHERE END_DATE = DATE '9999-12-31'
), cur AS (
    SELECT * EXCLUDE (rn_open) FROM (
        SELECT *, row_number() OVER (PARTITION BY PLACEMENT_ID ORDER BY EFFECTIVE_DATE DESC, PLACEMENT DESC NULLS LAST, JOB DESC NULLS LAST, COMPANY DESC NULLS LAST, PERSON_PLACED DESC NULLS LAST, CANDIDATE_FULL_NAME DESC NULLS LAST, BILLING_TERM DESC NULLS LAST, FEE_TIER DESC NULLS LAST, FEE_AMOUNT DESC NULLS LAST, ACTUAL_FEE_PERCENTAGE DESC NULLS LAST, SALARY DESC NULLS LAST, BILL_RATE DESC NULLS LAST, PAY_RATE DESC NULLS LAST, BILLING_DATE DESC NULLS LAST, ASSIGNMENT_END_DATE DESC NULLS LAST, ASSIGNMENT_ENDED DESC NULLS LAST, FALLOFF DESC NULLS LAST, FALLOFF_REASON DESC NULLS LAST, APPROVED_FOR_BILLING DESC NULLS LAST, BILLING_NOTES DESC NULLS LAST, RECRUITER_CREDIT DESC NULLS LAST, CANDIDATE_CREDIT DESC NULLS LAST, CREATED_BY_ID DESC NULLS LAST, CREATED_DATE_DT DESC NULLS LAST, CREATED_DATE_TS DESC NULLS LAST, LAST_MODIFIED_BY_ID DESC NULLS LAST, LAST_MODIFIED_DATE_DT DESC NULLS LAST, LAST_MODIFIED_DATE_TS DESC NULLS LAST, IS_DELETED DESC NULLS LAST) AS rn_open FROM openv
    ) WHERE rn_open = 1
), raw AS (
    SELECT *, CAST(epoch_ms(LastModifiedDate - 18000000) AS DATE) + 1 AS load_day FROM placement_extracts r
    WHERE NOT EXISTS (SELECT 1 FROM late WHERE late.Id = r.Id AND late.LastModifiedDate = r.LastModifiedDate AND late.landed_at = r.landed_at)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id, load_day ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn
    FROM raw WHERE load_day BETWEEN DATE '2025-01-02' AND DATE '2025-07-01'
), days AS (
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
        load_day
    FROM ranked WHERE rn = 1
), seq AS (
    SELECT PLACEMENT_ID, PLACEMENT, JOB, COMPANY, PERSON_PLACED, CANDIDATE_FULL_NAME, BILLING_TERM, FEE_TIER, FEE_AMOUNT, ACTUAL_FEE_PERCENTAGE, SALARY, BILL_RATE, PAY_RATE, BILLING_DATE, ASSIGNMENT_END_DATE, ASSIGNMENT_ENDED, FALLOFF, FALLOFF_REASON, APPROVED_FOR_BILLING, BILLING_NOTES, RECRUITER_CREDIT, CANDIDATE_CREDIT, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, LAST_MODIFIED_BY_ID, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, IS_DELETED, EFFECTIVE_DATE AS d, true AS is_seed FROM cur WHERE PLACEMENT_ID IN (SELECT PLACEMENT_ID FROM days)
    UNION ALL
    SELECT PLACEMENT_ID, PLACEMENT, JOB, COMPANY, PERSON_PLACED, CANDIDATE_FULL_NAME, BILLING_TERM, FEE_TIER, FEE_AMOUNT, ACTUAL_FEE_PERCENTAGE, SALARY, BILL_RATE, PAY_RATE, BILLING_DATE, ASSIGNMENT_END_DATE, ASSIGNMENT_ENDED, FALLOFF, FALLOFF_REASON, APPROVED_FOR_BILLING, BILLING_NOTES, RECRUITER_CREDIT, CANDIDATE_CREDIT, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, LAST_MODIFIED_BY_ID, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, IS_DELETED, load_day, false FROM days x
    WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.PLACEMENT_ID = x.PLACEMENT_ID AND c.EFFECTIVE_DATE >= x.load_day)
), cmp AS (
    SELECT *, lag(row(PLACEMENT, JOB, COMPANY, PERSON_PLACED, CANDIDATE_FULL_NAME, BILLING_TERM, FEE_TIER, FEE_AMOUNT, ACTUAL_FEE_PERCENTAGE, SALARY, BILL_RATE, PAY_RATE, BILLING_DATE, ASSIGNMENT_END_DATE, ASSIGNMENT_ENDED, FALLOFF, FALLOFF_REASON, APPROVED_FOR_BILLING, BILLING_NOTES, RECRUITER_CREDIT, CANDIDATE_CREDIT, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, IS_DELETED)) OVER w AS prev, row(PLACEMENT, JOB, COMPANY, PERSON_PLACED, CANDIDATE_FULL_NAME, BILLING_TERM, FEE_TIER, FEE_AMOUNT, ACTUAL_FEE_PERCENTAGE, SALARY, BILL_RATE, PAY_RATE, BILLING_DATE, ASSIGNMENT_END_DATE, ASSIGNMENT_ENDED, FALLOFF, FALLOFF_REASON, APPROVED_FOR_BILLING, BILLING_NOTES, RECRUITER_CREDIT, CANDIDATE_CREDIT, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, IS_DELETED) AS cur_row, row_number() OVER w AS k
    FROM seq WINDOW w AS (PARTITION BY PLACEMENT_ID ORDER BY d, is_seed DESC)
), lab AS (
    SELECT *, CASE WHEN is_seed THEN 'seed' WHEN k = 1 THEN 'new'
                   WHEN prev IS NOT DISTINCT FROM cur_row THEN 'unchanged' ELSE 'changed' END AS CHANGE_TYPE
    FROM cmp
), ver AS (
    SELECT *, coalesce(lead(d) OVER (PARTITION BY PLACEMENT_ID ORDER BY d, is_seed DESC) - 1, DATE '9999-12-31') AS new_end
    FROM lab WHERE CHANGE_TYPE <> 'unchanged'
)
, ends AS (
    SELECT PLACEMENT_ID, d AS s, new_end FROM ver WHERE CHANGE_TYPE = 'seed'
)
SELECT v.* REPLACE (CASE WHEN e.PLACEMENT_ID IS NOT NULL AND v.END_DATE = DATE '9999-12-31' AND EXISTS (SELECT 1 FROM cur c WHERE c.PLACEMENT_ID = v.PLACEMENT_ID AND c IS NOT DISTINCT FROM v)
                         THEN e.new_end ELSE v.END_DATE END AS END_DATE)
FROM placement_versions v LEFT JOIN ends e ON v.PLACEMENT_ID = e.PLACEMENT_ID
UNION ALL
SELECT PLACEMENT_ID, PLACEMENT, JOB, COMPANY, PERSON_PLACED, CANDIDATE_FULL_NAME, BILLING_TERM, FEE_TIER, FEE_AMOUNT, ACTUAL_FEE_PERCENTAGE, SALARY, BILL_RATE, PAY_RATE, BILLING_DATE, ASSIGNMENT_END_DATE, ASSIGNMENT_ENDED, FALLOFF, FALLOFF_REASON, APPROVED_FOR_BILLING, BILLING_NOTES, RECRUITER_CREDIT, CANDIDATE_CREDIT, CREATED_BY_ID, CREATED_DATE_DT, CREATED_DATE_TS, LAST_MODIFIED_BY_ID, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, IS_DELETED, d AS EFFECTIVE_DATE, new_end AS END_DATE FROM ver WHERE CHANGE_TYPE IN ('new', 'changed')
