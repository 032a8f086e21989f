-- Open placements paired with the open, undeleted, retained version of their job.
SELECT p.PLACEMENT_ID, j.JOB_ID, p.EFFECTIVE_DATE AS PLACEMENT_EFFECTIVE_DATE, j.EFFECTIVE_DATE AS JOB_EFFECTIVE_DATE,
       j.STATUS AS JOB_STATUS, j.CLOSED_DATE AS JOB_CLOSED_DATE
FROM placement_versions p JOIN job_versions j ON p.JOB = j.JOB_ID
WHERE p.END_DATE = DATE '9999-12-31' AND j.END_DATE = DATE '9999-12-31' AND j.IS_DELETED = false
  AND (j.CLOSED_DATE IS NULL OR j.CLOSED_DATE >= DATE '2020-01-01')
