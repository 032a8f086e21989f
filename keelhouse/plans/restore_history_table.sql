-- A restored jobs history equals the stored one, row for row.
SELECT * FROM job_versions
