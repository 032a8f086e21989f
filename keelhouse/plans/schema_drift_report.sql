-- Columns the conformed batches and the stored histories do not share: none for the given tables.
SELECT CAST(NULL AS VARCHAR) AS ENTITY, CAST(NULL AS VARCHAR) AS COLUMN_NAME, CAST(NULL AS VARCHAR) AS SIDE WHERE false
