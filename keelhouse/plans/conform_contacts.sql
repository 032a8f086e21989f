-- Typed contact rows; missing text becomes ''.
SELECT
    coalesce("Id", '') AS CONTACT_ID,
    coalesce("Name", '') AS NAME,
    coalesce("Full_Name__c", '') AS FULL_NAME,
    coalesce("Email", '') AS EMAIL,
    coalesce("Phone", '') AS PHONE,
    coalesce("MobilePhone", '') AS MOBILE_PHONE,
    coalesce("HomePhone", '') AS HOME_PHONE,
    coalesce("Title", '') AS TITLE,
    coalesce("AccountId", '') AS COMPANY_ID,
    coalesce("OwnerId", '') AS CONTACT_OWNER,
    coalesce("RecordTypeId", '') AS CONTACT_RECORD_TYPE_ID,
    coalesce("Candidate_Status__c", '') AS CANDIDATE_STATUS,
    coalesce("Candidate_Source__c", '') AS CANDIDATE_SOURCE,
    coalesce("Contact_Source__c", '') AS CONTACT_SOURCE,
    CAST("Active__c" AS BOOLEAN) AS ACTIVE,
    CAST("DoNotCall" AS BOOLEAN) AS DO_NOT_CALL,
    CAST("HasOptedOutOfEmail" AS BOOLEAN) AS EMAIL_OPT_OUT,
    coalesce("EmailBouncedReason", '') AS EMAIL_BOUNCED_REASON,
    CAST("Current_Income__c" AS DOUBLE) AS CURRENT_INCOME,
    CAST("Desired_Income__c" AS DOUBLE) AS DESIRED_INCOME,
    CAST("Call_List_Count__c" AS DOUBLE) AS CALL_LIST_COUNT,
    coalesce("Home_address_2__c", '') AS HOME_ADDRESS,
    coalesce("Regional_Area__c", '') AS REGIONAL_AREA,
    coalesce("State_Area__c", '') AS STATE_AREA,
    coalesce("Primary_Background__c", '') AS PRIMARY_BACKGROUND,
    coalesce(CASE WHEN regexp_full_match("Last_Placement_Date__c", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime("Last_Placement_Date__c", '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match("Last_Placement_Date__c", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime("Last_Placement_Date__c", '%m/%d/%Y')::DATE END) AS LAST_PLACEMENT_DATE,
    coalesce("CreatedById", '') AS CREATED_BY,
    CAST((epoch_ms("CreatedDate" - "CreatedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS DATE) AS CREATED_DATE_DT,
    (epoch_ms("CreatedDate" - "CreatedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS CREATED_DATE_TS,
    coalesce("LastModifiedById", '') AS LAST_MODIFIED_BY,
    CAST((epoch_ms("LastModifiedDate" - "LastModifiedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS DATE) AS LAST_MODIFIED_DATE_DT,
    (epoch_ms("LastModifiedDate" - "LastModifiedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS LAST_MODIFIED_DATE_TS,
    CAST("IsDeleted" AS BOOLEAN) AS IS_DELETED
FROM contact_records
