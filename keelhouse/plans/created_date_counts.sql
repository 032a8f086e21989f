-- Companies per Eastern created day and per modified day.
WITH c AS (
    SELECT
        "Id" AS COMPANY_ID,
        "Name" AS NAME,
        "External_Account_Id__c" AS ACCOUNT_ID,
        "Account_Manager__c" AS ACCOUNT_MANAGER,
        CAST("Do_Not_Generate_HRPO_Initial__c" AS BOOLEAN) AS DO_NOT_GENERATE_HRPO_INITIAL,
        "Industry" AS INDUSTRY,
        CAST((epoch_ms("LastModifiedDate" - "LastModifiedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS DATE) AS LAST_MODIFIED_DATE_DT,
        (epoch_ms("LastModifiedDate" - "LastModifiedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS LAST_MODIFIED_DATE_TS,
        epoch_ms("LastViewedDate")::TIMESTAMPTZ AS LAST_VIEWED_DATE,
        "Website" AS WEBSITE,
        CAST((epoch_ms("CreatedDate" - "CreatedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS DATE) AS CREATED_DATE_DT,
        (epoch_ms("CreatedDate" - "CreatedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS CREATED_DATE_TS
    FROM company_records
)
SELECT 'created' AS DATE_KIND, CREATED_DATE_DT AS DAY, count(*) AS ROWS FROM c WHERE CREATED_DATE_DT IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'modified', LAST_MODIFIED_DATE_DT, count(*) FROM c WHERE LAST_MODIFIED_DATE_DT IS NOT NULL GROUP BY 2
