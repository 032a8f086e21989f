-- Users history after the daily loads of every run date up to 2025-03-04.
WITH raw AS (
    SELECT *, CAST(epoch_ms(LastModifiedDate - 18000000) AS DATE) + 1 AS load_day FROM user_extracts WHERE CAST(epoch_ms(LastModifiedDate - 18000000) AS DATE) + 1 <= DATE '2025-03-04'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id, load_day ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn FROM raw
), conformed AS (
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
        load_day
    FROM ranked WHERE rn = 1
), cmp AS (
    SELECT *, lag(row(ACTIVE, ALIAS, CREATED_DATE_DT, CREATED_DATE_TS, EMAIL, LAST_LOGIN_DATE, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, LAST_PASSWORD_CHANGE_DATE, LAST_VIEWED_DATE, MOBILE_PHONE_NUMBER, MONTHLY_POINT_GOAL, NAME, PAYROLL_NAME, PHONE, PHOTO, PROFILE, TITLE, FULL_PHOTO, USER_TYPE, USERNAME, COMMISSION_ELIGIBLE, MANAGER_ID, ROLE, COACH_NAME)) OVER w AS prev, row(ACTIVE, ALIAS, CREATED_DATE_DT, CREATED_DATE_TS, EMAIL, LAST_LOGIN_DATE, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, LAST_PASSWORD_CHANGE_DATE, LAST_VIEWED_DATE, MOBILE_PHONE_NUMBER, MONTHLY_POINT_GOAL, NAME, PAYROLL_NAME, PHONE, PHOTO, PROFILE, TITLE, FULL_PHOTO, USER_TYPE, USERNAME, COMMISSION_ELIGIBLE, MANAGER_ID, ROLE, COACH_NAME) AS cur, row_number() OVER w AS k
    FROM conformed WINDOW w AS (PARTITION BY USER_ID ORDER BY load_day)
), kept AS (
    SELECT * FROM cmp WHERE k = 1 OR prev IS DISTINCT FROM cur
)
SELECT USER_ID, ACTIVE, ALIAS, CREATED_DATE_DT, CREATED_DATE_TS, EMAIL, LAST_LOGIN_DATE, LAST_MODIFIED_DATE_DT, LAST_MODIFIED_DATE_TS, LAST_PASSWORD_CHANGE_DATE, LAST_VIEWED_DATE, MOBILE_PHONE_NUMBER, MONTHLY_POINT_GOAL, NAME, PAYROLL_NAME, PHONE, PHOTO, PROFILE, TITLE, FULL_PHOTO, USER_TYPE, USERNAME, COMMISSION_ELIGIBLE, MANAGER_ID, ROLE, COACH_NAME, load_day AS EFFECTIVE_DATE,
       coalesce(lead(load_day) OVER (PARTITION BY USER_ID ORDER BY load_day) - 1, DATE '9999-12-31') AS END_DATE
FROM kept
