-- Per placement, the periods over which its falloff and assignment-ended flags both stayed the same.
WITH d AS (
    SELECT DISTINCT * FROM placement_versions WHERE END_DATE >= EFFECTIVE_DATE
), o AS (
    SELECT PLACEMENT_ID, FALLOFF, ASSIGNMENT_ENDED, EFFECTIVE_DATE, END_DATE, row_number() OVER w AS k,
           lag(row(FALLOFF, ASSIGNMENT_ENDED)) OVER w AS prev
    FROM d WINDOW w AS (PARTITION BY PLACEMENT_ID ORDER BY EFFECTIVE_DATE, END_DATE,
        PLACEMENT NULLS FIRST, JOB NULLS FIRST, COMPANY NULLS FIRST, PERSON_PLACED NULLS FIRST, CANDIDATE_FULL_NAME NULLS FIRST, BILLING_TERM NULLS FIRST, FEE_TIER NULLS FIRST, FEE_AMOUNT NULLS FIRST, ACTUAL_FEE_PERCENTAGE NULLS FIRST, SALARY NULLS FIRST, BILL_RATE NULLS FIRST, PAY_RATE NULLS FIRST, BILLING_DATE NULLS FIRST, ASSIGNMENT_END_DATE NULLS FIRST, ASSIGNMENT_ENDED NULLS FIRST, FALLOFF NULLS FIRST, FALLOFF_REASON NULLS FIRST, APPROVED_FOR_BILLING NULLS FIRST, BILLING_NOTES NULLS FIRST, RECRUITER_CREDIT NULLS FIRST, CANDIDATE_CREDIT NULLS FIRST, CREATED_BY_ID NULLS FIRST, CREATED_DATE_DT NULLS FIRST, CREATED_DATE_TS NULLS FIRST, LAST_MODIFIED_BY_ID NULLS FIRST, LAST_MODIFIED_DATE_DT NULLS FIRST, LAST_MODIFIED_DATE_TS NULLS FIRST, IS_DELETED NULLS FIRST)
), s AS (
    SELECT *, sum(CASE WHEN k = 1 OR prev IS DISTINCT FROM row(FALLOFF, ASSIGNMENT_ENDED) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY PLACEMENT_ID ORDER BY k ROWS UNBOUNDED PRECEDING) AS span
    FROM o
)
SELECT PLACEMENT_ID, any_value(FALLOFF) AS FALLOFF, any_value(ASSIGNMENT_ENDED) AS ASSIGNMENT_ENDED,
       min(EFFECTIVE_DATE) AS START_DATE, max(struct_pack(e := EFFECTIVE_DATE, x := END_DATE)).x AS END_DATE,
       count(*) AS VERSIONS
FROM s GROUP BY PLACEMENT_ID, span
