-- Per job, the periods over which its status stayed the same.
WITH d AS (
    SELECT DISTINCT * FROM job_versions WHERE END_DATE >= EFFECTIVE_DATE
), o AS (
    SELECT JOB_ID, STATUS, EFFECTIVE_DATE, END_DATE, row_number() OVER w AS k, lag(STATUS) OVER w AS prev
    FROM d WINDOW w AS (PARTITION BY JOB_ID ORDER BY EFFECTIVE_DATE, END_DATE,
        NAME NULLS FIRST, JOB_NUMBER NULLS FIRST, STATUS NULLS FIRST, COMPANY NULLS FIRST, COMPANY_NAME NULLS FIRST, RECORD_TYPE_NAME NULLS FIRST, OPEN_DATE NULLS FIRST, CLOSED_DATE NULLS FIRST, TARGETED_BILLING_DATE NULLS FIRST, BUDGETED_START_DATE NULLS FIRST, INTAKE_COMPLETED NULLS FIRST, INTAKE_COMPLETED_DATE NULLS FIRST, INVOICE_PAID_DATE NULLS FIRST, FEE_AMOUNT NULLS FIRST, FEE_TIER NULLS FIRST, SALARY_LOW NULLS FIRST, SALARY_MID NULLS FIRST, MINIMUM_PAY_RATE NULLS FIRST, MAXIMUM_PAY_RATE NULLS FIRST, FTE NULLS FIRST, DAYS_OPEN NULLS FIRST, COUNT_TOTAL_SUBMITTALS NULLS FIRST, COUNT_TOTAL_OFFERS NULLS FIRST, CITY NULLS FIRST, STATE_AREA NULLS FIRST, REGIONAL_AREA NULLS FIRST, INDUSTRY NULLS FIRST, JOB_OWNER NULLS FIRST, OWNER_ID NULLS FIRST, HIRING_MANAGER NULLS FIRST, CONTACT NULLS FIRST, COMPENSATION_COMMENTS NULLS FIRST, EXTERNAL_CHALLENGES NULLS FIRST, CREATED_BY_ID NULLS FIRST, CREATED_DATE_DT NULLS FIRST, CREATED_DATE_TS NULLS FIRST, LAST_MODIFIED_BY_ID NULLS FIRST, LAST_MODIFIED_DATE_DT NULLS FIRST, LAST_MODIFIED_DATE_TS NULLS FIRST, IS_DELETED NULLS FIRST)
), s AS (
    SELECT *, sum(CASE WHEN k = 1 OR prev IS DISTINCT FROM STATUS THEN 1 ELSE 0 END)
                  OVER (PARTITION BY JOB_ID ORDER BY k ROWS UNBOUNDED PRECEDING) AS span
    FROM o
)
SELECT JOB_ID, any_value(STATUS) AS STATUS, min(EFFECTIVE_DATE) AS START_DATE,
       max(struct_pack(e := EFFECTIVE_DATE, x := END_DATE)).x AS END_DATE, count(*) AS VERSIONS
FROM s GROUP BY JOB_ID, span
