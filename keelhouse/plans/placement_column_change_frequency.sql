-- How often each tracked placement column changes between consecutive stored versions.
WITH d AS (
    SELECT DISTINCT * FROM placement_versions WHERE END_DATE >= EFFECTIVE_DATE
), o AS (
    SELECT *, row_number() OVER w AS k,
        lag(PLACEMENT) OVER w AS p_PLACEMENT,
        lag(JOB) OVER w AS p_JOB,
        lag(COMPANY) OVER w AS p_COMPANY,
        lag(PERSON_PLACED) OVER w AS p_PERSON_PLACED,
        lag(CANDIDATE_FULL_NAME) OVER w AS p_CANDIDATE_FULL_NAME,
        lag(BILLING_TERM) OVER w AS p_BILLING_TERM,
        lag(FEE_TIER) OVER w AS p_FEE_TIER,
        lag(FEE_AMOUNT) OVER w AS p_FEE_AMOUNT,
        lag(ACTUAL_FEE_PERCENTAGE) OVER w AS p_ACTUAL_FEE_PERCENTAGE,
        lag(SALARY) OVER w AS p_SALARY,
        lag(BILL_RATE) OVER w AS p_BILL_RATE,
        lag(PAY_RATE) OVER w AS p_PAY_RATE,
        lag(BILLING_DATE) OVER w AS p_BILLING_DATE,
        lag(ASSIGNMENT_END_DATE) OVER w AS p_ASSIGNMENT_END_DATE,
        lag(ASSIGNMENT_ENDED) OVER w AS p_ASSIGNMENT_ENDED,
        lag(FALLOFF) OVER w AS p_FALLOFF,
        lag(FALLOFF_REASON) OVER w AS p_FALLOFF_REASON,
        lag(APPROVED_FOR_BILLING) OVER w AS p_APPROVED_FOR_BILLING,
        lag(BILLING_NOTES) OVER w AS p_BILLING_NOTES,
        lag(RECRUITER_CREDIT) OVER w AS p_RECRUITER_CREDIT,
        lag(CANDIDATE_CREDIT) OVER w AS p_CANDIDATE_CREDIT,
        lag(CREATED_BY_ID) OVER w AS p_CREATED_BY_ID,
        lag(CREATED_DATE_DT) OVER w AS p_CREATED_DATE_DT,
        lag(CREATED_DATE_TS) OVER w AS p_CREATED_DATE_TS,
        lag(IS_DELETED) OVER w AS p_IS_DELETED
    FROM d WINDOW w AS (PARTITION BY PLACEMENT_ID ORDER BY EFFECTIVE_DATE, END_DATE,
        PLACEMENT NULLS FIRST, JOB NULLS FIRST, COMPANY NULLS FIRST, PERSON_PLACED NULLS FIRST, CANDIDATE_FULL_NAME NULLS FIRST, BILLING_TERM NULLS FIRST, FEE_TIER NULLS FIRST, FEE_AMOUNT NULLS FIRST, ACTUAL_FEE_PERCENTAGE NULLS FIRST, SALARY NULLS FIRST, BILL_RATE NULLS FIRST, PAY_RATE NULLS FIRST, BILLING_DATE NULLS FIRST, ASSIGNMENT_END_DATE NULLS FIRST, ASSIGNMENT_ENDED NULLS FIRST, FALLOFF NULLS FIRST, FALLOFF_REASON NULLS FIRST, APPROVED_FOR_BILLING NULLS FIRST, BILLING_NOTES NULLS FIRST, RECRUITER_CREDIT NULLS FIRST, CANDIDATE_CREDIT NULLS FIRST, CREATED_BY_ID NULLS FIRST, CREATED_DATE_DT NULLS FIRST, CREATED_DATE_TS NULLS FIRST, LAST_MODIFIED_BY_ID NULLS FIRST, LAST_MODIFIED_DATE_DT NULLS FIRST, LAST_MODIFIED_DATE_TS NULLS FIRST, IS_DELETED NULLS FIRST)
)
SELECT 'PLACEMENT' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND PLACEMENT IS DISTINCT FROM p_PLACEMENT) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'JOB' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND JOB IS DISTINCT FROM p_JOB) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'COMPANY' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND COMPANY IS DISTINCT FROM p_COMPANY) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'PERSON_PLACED' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND PERSON_PLACED IS DISTINCT FROM p_PERSON_PLACED) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'CANDIDATE_FULL_NAME' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND CANDIDATE_FULL_NAME IS DISTINCT FROM p_CANDIDATE_FULL_NAME) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'BILLING_TERM' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND BILLING_TERM IS DISTINCT FROM p_BILLING_TERM) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'FEE_TIER' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND FEE_TIER IS DISTINCT FROM p_FEE_TIER) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'FEE_AMOUNT' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND FEE_AMOUNT IS DISTINCT FROM p_FEE_AMOUNT) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'ACTUAL_FEE_PERCENTAGE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND ACTUAL_FEE_PERCENTAGE IS DISTINCT FROM p_ACTUAL_FEE_PERCENTAGE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'SALARY' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND SALARY IS DISTINCT FROM p_SALARY) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'BILL_RATE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND BILL_RATE IS DISTINCT FROM p_BILL_RATE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'PAY_RATE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND PAY_RATE IS DISTINCT FROM p_PAY_RATE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'BILLING_DATE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND BILLING_DATE IS DISTINCT FROM p_BILLING_DATE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'ASSIGNMENT_END_DATE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND ASSIGNMENT_END_DATE IS DISTINCT FROM p_ASSIGNMENT_END_DATE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'ASSIGNMENT_ENDED' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND ASSIGNMENT_ENDED IS DISTINCT FROM p_ASSIGNMENT_ENDED) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'FALLOFF' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND FALLOFF IS DISTINCT FROM p_FALLOFF) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'FALLOFF_REASON' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND FALLOFF_REASON IS DISTINCT FROM p_FALLOFF_REASON) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'APPROVED_FOR_BILLING' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND APPROVED_FOR_BILLING IS DISTINCT FROM p_APPROVED_FOR_BILLING) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'BILLING_NOTES' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND BILLING_NOTES IS DISTINCT FROM p_BILLING_NOTES) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'RECRUITER_CREDIT' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND RECRUITER_CREDIT IS DISTINCT FROM p_RECRUITER_CREDIT) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'CANDIDATE_CREDIT' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND CANDIDATE_CREDIT IS DISTINCT FROM p_CANDIDATE_CREDIT) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'CREATED_BY_ID' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND CREATED_BY_ID IS DISTINCT FROM p_CREATED_BY_ID) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'CREATED_DATE_DT' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND CREATED_DATE_DT IS DISTINCT FROM p_CREATED_DATE_DT) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'CREATED_DATE_TS' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND CREATED_DATE_TS IS DISTINCT FROM p_CREATED_DATE_TS) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'IS_DELETED' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND IS_DELETED IS DISTINCT FROM p_IS_DELETED) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
