-- How often each tracked job column changes between consecutive stored versions.
WITH d AS (
    SELECT DISTINCT * FROM job_versions WHERE END_DATE >= EFFECTIVE_DATE
), o AS (
    SELECT *, row_number() OVER w AS k,
        lag(NAME) OVER w AS p_NAME,
        lag(JOB_NUMBER) OVER w AS p_JOB_NUMBER,
        lag(STATUS) OVER w AS p_STATUS,
        lag(COMPANY) OVER w AS p_COMPANY,
        lag(COMPANY_NAME) OVER w AS p_COMPANY_NAME,
        lag(RECORD_TYPE_NAME) OVER w AS p_RECORD_TYPE_NAME,
        lag(OPEN_DATE) OVER w AS p_OPEN_DATE,
        lag(CLOSED_DATE) OVER w AS p_CLOSED_DATE,
        lag(TARGETED_BILLING_DATE) OVER w AS p_TARGETED_BILLING_DATE,
        lag(BUDGETED_START_DATE) OVER w AS p_BUDGETED_START_DATE,
        lag(INTAKE_COMPLETED) OVER w AS p_INTAKE_COMPLETED,
        lag(INTAKE_COMPLETED_DATE) OVER w AS p_INTAKE_COMPLETED_DATE,
        lag(INVOICE_PAID_DATE) OVER w AS p_INVOICE_PAID_DATE,
        lag(FEE_AMOUNT) OVER w AS p_FEE_AMOUNT,
        lag(FEE_TIER) OVER w AS p_FEE_TIER,
        lag(SALARY_LOW) OVER w AS p_SALARY_LOW,
        lag(SALARY_MID) OVER w AS p_SALARY_MID,
        lag(MINIMUM_PAY_RATE) OVER w AS p_MINIMUM_PAY_RATE,
        lag(MAXIMUM_PAY_RATE) OVER w AS p_MAXIMUM_PAY_RATE,
        lag(FTE) OVER w AS p_FTE,
        lag(COUNT_TOTAL_SUBMITTALS) OVER w AS p_COUNT_TOTAL_SUBMITTALS,
        lag(COUNT_TOTAL_OFFERS) OVER w AS p_COUNT_TOTAL_OFFERS,
        lag(CITY) OVER w AS p_CITY,
        lag(STATE_AREA) OVER w AS p_STATE_AREA,
        lag(REGIONAL_AREA) OVER w AS p_REGIONAL_AREA,
        lag(INDUSTRY) OVER w AS p_INDUSTRY,
        lag(JOB_OWNER) OVER w AS p_JOB_OWNER,
        lag(OWNER_ID) OVER w AS p_OWNER_ID,
        lag(HIRING_MANAGER) OVER w AS p_HIRING_MANAGER,
        lag(CONTACT) OVER w AS p_CONTACT,
        lag(COMPENSATION_COMMENTS) OVER w AS p_COMPENSATION_COMMENTS,
        lag(EXTERNAL_CHALLENGES) OVER w AS p_EXTERNAL_CHALLENGES,
        lag(CREATED_BY_ID) OVER w AS p_CREATED_BY_ID,
        lag(CREATED_DATE_DT) OVER w AS p_CREATED_DATE_DT,
        lag(CREATED_DATE_TS) OVER w AS p_CREATED_DATE_TS,
        lag(IS_DELETED) OVER w AS p_IS_DELETED
    FROM d WINDOW w AS (PARTITION BY JOB_ID ORDER BY EFFECTIVE_DATE, END_DATE,
        NAME NULLS FIRST, JOB_NUMBER NULLS FIRST, STATUS NULLS FIRST, COMPANY NULLS FIRST, COMPANY_NAME NULLS FIRST, RECORD_TYPE_NAME NULLS FIRST, OPEN_DATE NULLS FIRST, CLOSED_DATE NULLS FIRST, TARGETED_BILLING_DATE NULLS FIRST, BUDGETED_START_DATE NULLS FIRST, INTAKE_COMPLETED NULLS FIRST, INTAKE_COMPLETED_DATE NULLS FIRST, INVOICE_PAID_DATE NULLS FIRST, FEE_AMOUNT NULLS FIRST, FEE_TIER NULLS FIRST, SALARY_LOW NULLS FIRST, SALARY_MID NULLS FIRST, MINIMUM_PAY_RATE NULLS FIRST, MAXIMUM_PAY_RATE NULLS FIRST, FTE NULLS FIRST, DAYS_OPEN NULLS FIRST, COUNT_TOTAL_SUBMITTALS NULLS FIRST, COUNT_TOTAL_OFFERS NULLS FIRST, CITY NULLS FIRST, STATE_AREA NULLS FIRST, REGIONAL_AREA NULLS FIRST, INDUSTRY NULLS FIRST, JOB_OWNER NULLS FIRST, OWNER_ID NULLS FIRST, HIRING_MANAGER NULLS FIRST, CONTACT NULLS FIRST, COMPENSATION_COMMENTS NULLS FIRST, EXTERNAL_CHALLENGES NULLS FIRST, CREATED_BY_ID NULLS FIRST, CREATED_DATE_DT NULLS FIRST, CREATED_DATE_TS NULLS FIRST, LAST_MODIFIED_BY_ID NULLS FIRST, LAST_MODIFIED_DATE_DT NULLS FIRST, LAST_MODIFIED_DATE_TS NULLS FIRST, IS_DELETED NULLS FIRST)
)
SELECT 'NAME' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND NAME IS DISTINCT FROM p_NAME) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'JOB_NUMBER' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND JOB_NUMBER IS DISTINCT FROM p_JOB_NUMBER) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'STATUS' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND STATUS IS DISTINCT FROM p_STATUS) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'COMPANY' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND COMPANY IS DISTINCT FROM p_COMPANY) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'COMPANY_NAME' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND COMPANY_NAME IS DISTINCT FROM p_COMPANY_NAME) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'RECORD_TYPE_NAME' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND RECORD_TYPE_NAME IS DISTINCT FROM p_RECORD_TYPE_NAME) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'OPEN_DATE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND OPEN_DATE IS DISTINCT FROM p_OPEN_DATE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'CLOSED_DATE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND CLOSED_DATE IS DISTINCT FROM p_CLOSED_DATE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'TARGETED_BILLING_DATE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND TARGETED_BILLING_DATE IS DISTINCT FROM p_TARGETED_BILLING_DATE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'BUDGETED_START_DATE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND BUDGETED_START_DATE IS DISTINCT FROM p_BUDGETED_START_DATE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'INTAKE_COMPLETED' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND INTAKE_COMPLETED IS DISTINCT FROM p_INTAKE_COMPLETED) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'INTAKE_COMPLETED_DATE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND INTAKE_COMPLETED_DATE IS DISTINCT FROM p_INTAKE_COMPLETED_DATE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'INVOICE_PAID_DATE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND INVOICE_PAID_DATE IS DISTINCT FROM p_INVOICE_PAID_DATE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'FEE_AMOUNT' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND FEE_AMOUNT IS DISTINCT FROM p_FEE_AMOUNT) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'FEE_TIER' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND FEE_TIER IS DISTINCT FROM p_FEE_TIER) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'SALARY_LOW' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND SALARY_LOW IS DISTINCT FROM p_SALARY_LOW) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'SALARY_MID' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND SALARY_MID IS DISTINCT FROM p_SALARY_MID) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'MINIMUM_PAY_RATE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND MINIMUM_PAY_RATE IS DISTINCT FROM p_MINIMUM_PAY_RATE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'MAXIMUM_PAY_RATE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND MAXIMUM_PAY_RATE IS DISTINCT FROM p_MAXIMUM_PAY_RATE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'FTE' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND FTE IS DISTINCT FROM p_FTE) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'COUNT_TOTAL_SUBMITTALS' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND COUNT_TOTAL_SUBMITTALS IS DISTINCT FROM p_COUNT_TOTAL_SUBMITTALS) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'COUNT_TOTAL_OFFERS' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND COUNT_TOTAL_OFFERS IS DISTINCT FROM p_COUNT_TOTAL_OFFERS) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'CITY' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND CITY IS DISTINCT FROM p_CITY) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'STATE_AREA' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND STATE_AREA IS DISTINCT FROM p_STATE_AREA) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'REGIONAL_AREA' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND REGIONAL_AREA IS DISTINCT FROM p_REGIONAL_AREA) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'INDUSTRY' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND INDUSTRY IS DISTINCT FROM p_INDUSTRY) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'JOB_OWNER' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND JOB_OWNER IS DISTINCT FROM p_JOB_OWNER) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'OWNER_ID' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND OWNER_ID IS DISTINCT FROM p_OWNER_ID) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'HIRING_MANAGER' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND HIRING_MANAGER IS DISTINCT FROM p_HIRING_MANAGER) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'CONTACT' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND CONTACT IS DISTINCT FROM p_CONTACT) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'COMPENSATION_COMMENTS' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND COMPENSATION_COMMENTS IS DISTINCT FROM p_COMPENSATION_COMMENTS) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'EXTERNAL_CHALLENGES' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND EXTERNAL_CHALLENGES IS DISTINCT FROM p_EXTERNAL_CHALLENGES) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'CREATED_BY_ID' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND CREATED_BY_ID IS DISTINCT FROM p_CREATED_BY_ID) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'CREATED_DATE_DT' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND CREATED_DATE_DT IS DISTINCT FROM p_CREATED_DATE_DT) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'CREATED_DATE_TS' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND CREATED_DATE_TS IS DISTINCT FROM p_CREATED_DATE_TS) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
UNION ALL
SELECT 'IS_DELETED' AS COLUMN_NAME, count(*) FILTER (WHERE k > 1 AND IS_DELETED IS DISTINCT FROM p_IS_DELETED) AS CHANGES, count(*) FILTER (WHERE k > 1) AS TRANSITIONS FROM o
