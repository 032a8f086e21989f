-- Open-job counts per company and day of 2020-01-01 to 2025-01-01; zero pairs omitted.
WITH cal AS (
    SELECT CAST(d AS DATE) AS EFFECTIVE_DATE FROM range(DATE '2020-01-01', DATE '2025-01-02', INTERVAL 1 DAY) t(d)
), v AS (
    SELECT COMPANY, EFFECTIVE_DATE AS s, END_DATE AS e FROM job_versions
    WHERE coalesce(IS_DELETED = false, false)
      AND coalesce(lower(STATUS) NOT IN ('closed', 'on hold', 'hold'), true)
      AND coalesce(NOT contains(lower(NAME), 'funnel'), true)
      AND coalesce(NOT (contains(lower(COMPANY_NAME), 'test') OR contains(lower(COMPANY_NAME), 'training')
                        OR contains(lower(COMPANY_NAME), 'corvane')), true)
      AND coalesce(lower(RECORD_TYPE_NAME) IN ('rpo', 'hrpo', 'permanent', 'consulting', 'retained', 'internal recruitment'), false)
)
SELECT cal.EFFECTIVE_DATE, v.COMPANY, count(*) AS OPEN_INVENTORY
FROM cal JOIN v ON v.s <= cal.EFFECTIVE_DATE AND cal.EFFECTIVE_DATE <= v.e
GROUP BY cal.EFFECTIVE_DATE, v.COMPANY
