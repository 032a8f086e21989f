-- Each job key of the 2025-03-04 batch and whether history holds any version of it.
SELECT k.Id AS JOB_ID, EXISTS (SELECT 1 FROM job_versions v WHERE v.JOB_ID = k.Id) AS IN_HISTORY
FROM (SELECT DISTINCT Id FROM job_extracts
      WHERE LastModifiedDate >= epoch_ms(TIMESTAMP '2025-03-03 05:00:00')
        AND LastModifiedDate < epoch_ms(TIMESTAMP '2025-03-04 05:00:00')) k
