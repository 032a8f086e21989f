-- Placement versions whose job has a version closed before 2020-01-01.
SELECT * FROM placement_versions WHERE JOB IN (SELECT JOB_ID FROM job_versions WHERE CLOSED_DATE < DATE '2020-01-01')
