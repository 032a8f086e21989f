-- Rows written per backed-up history table.
SELECT 'job_versions' AS TABLE_NAME, count(*) AS ROW_COUNT FROM job_versions
UNION ALL
SELECT 'placement_versions', count(*) FROM placement_versions
