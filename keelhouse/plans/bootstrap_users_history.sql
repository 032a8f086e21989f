-- First users load on 2025-01-02: each key's latest record modified before 2025-01-02 05:00Z, one open version.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn
    FROM user_extracts WHERE LastModifiedDate < epoch_ms(TIMESTAMP '2025-01-02 05:00:00')
)
SELECT
    coalesce("Id", '') AS USER_ID,
    CAST("IsActive" AS BOOLEAN) AS ACTIVE,
    coalesce("Alias", '') AS ALIAS,
    CAST((epoch_ms("CreatedDate" - "CreatedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS DATE) AS CREATED_DATE_DT,
    (epoch_ms("CreatedDate" - "CreatedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS CREATED_DATE_TS,
    coalesce("Email", '') AS EMAIL,
    CAST(epoch_ms("LastLoginDate") AS DATE) AS LAST_LOGIN_DATE,
    CAST((epoch_ms("LastModifiedDate" - "LastModifiedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS DATE) AS LAST_MODIFIED_DATE_DT,
    (epoch_ms("LastModifiedDate" - "LastModifiedDate" % 1000)::TIMESTAMPTZ AT TIME ZONE 'America/New_York') AS LAST_MODIFIED_DATE_TS,
    CAST(epoch_ms("LastPasswordChangeDate") AS DATE) AS LAST_PASSWORD_CHANGE_DATE,
    CAST(epoch_ms("LastViewedDate") AS DATE) AS LAST_VIEWED_DATE,
    coalesce("MobilePhone", '') AS MOBILE_PHONE_NUMBER,
    CAST("Monthly_Goal__c" AS DOUBLE) AS MONTHLY_POINT_GOAL,
    coalesce("Name", '') AS NAME,
    coalesce("Payroll_Name__c", '') AS PAYROLL_NAME,
    coalesce("Phone", '') AS PHONE,
    coalesce("SmallPhotoUrl", '') AS PHOTO,
    coalesce("ProfileId", '') AS PROFILE,
    coalesce("Title", '') AS TITLE,
    coalesce("FullPhotoUrl", '') AS FULL_PHOTO,
    coalesce("UserType", '') AS USER_TYPE,
    coalesce("Username", '') AS USERNAME,
    CAST("Commission_Eligible__c" AS BOOLEAN) AS COMMISSION_ELIGIBLE,
    coalesce("ManagerId", '') AS MANAGER_ID,
    coalesce("UserRoleId", '') AS ROLE,
    coalesce("Coach__c", '') AS COACH_NAME,
    DATE '2025-01-02' AS EFFECTIVE_DATE, DATE '9999-12-31' AS END_DATE
FROM ranked WHERE rn = 1
