-- Stored job versions in force on 2024-06-30.
SELECT * FROM job_versions WHERE EFFECTIVE_DATE <= DATE '2024-06-30' AND END_DATE >= DATE '2024-06-30'
