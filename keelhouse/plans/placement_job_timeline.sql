-- Pairs of placement and job versions in force on a common day.
WITH p AS (SELECT DISTINCT * FROM placement_versions), j AS (SELECT DISTINCT * FROM job_versions)
SELECT p.PLACEMENT_ID, j.JOB_ID, greatest(p.EFFECTIVE_DATE, j.EFFECTIVE_DATE) AS START_DATE, least(p.END_DATE, j.END_DATE) AS END_DATE,
       p.FALLOFF, p.FEE_AMOUNT, j.STATUS, j.COMPANY_NAME, j.JOB_OWNER
FROM p JOIN j ON p.JOB = j.JOB_ID AND p.EFFECTIVE_DATE <= j.END_DATE AND j.EFFECTIVE_DATE <= p.END_DATE
WHERE p.EFFECTIVE_DATE <= p.END_DATE AND j.EFFECTIVE_DATE <= j.END_DATE
