-- Job records modified or created in the window of run date 2025-03-04.
SELECT * FROM job_extracts
WHERE (LastModifiedDate >= epoch_ms(TIMESTAMP '2025-03-03 05:00:00') AND LastModifiedDate < epoch_ms(TIMESTAMP '2025-03-04 05:00:00'))
   OR (CreatedDate >= epoch_ms(TIMESTAMP '2025-03-03 05:00:00') AND CreatedDate < epoch_ms(TIMESTAMP '2025-03-04 05:00:00'))
