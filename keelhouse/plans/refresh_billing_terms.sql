-- The billing term lookup; the created instant stays in UTC.
SELECT
    "Id" AS BILLING_TERM_ID,
    "Name" AS BILLING_TERM_NAME,
    epoch_ms("CreatedDate")::TIMESTAMPTZ AS BILLING_TERM_CREATED_DATE,
    CAST("Active__c" AS BOOLEAN) AS BILLING_TERM_ACTIVE
FROM billing_terms
