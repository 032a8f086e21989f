-- The modified and created contact feeds of run date 2025-03-04, as one bag.
SELECT *, 'modified' AS FEED FROM contact_records
WHERE LastModifiedDate >= epoch_ms(TIMESTAMP '2025-03-03 05:00:00') AND LastModifiedDate < epoch_ms(TIMESTAMP '2025-03-04 05:00:00')
UNION ALL
SELECT *, 'created' AS FEED FROM contact_records
WHERE CreatedDate >= epoch_ms(TIMESTAMP '2025-03-03 05:00:00') AND CreatedDate < epoch_ms(TIMESTAMP '2025-03-04 05:00:00')
