-- Job versions closed before 2020-01-01.
SELECT * FROM job_versions WHERE CLOSED_DATE < DATE '2020-01-01'
