"""Declared schemas of the landed CRM extracts and the stored history tables.

Every scan uses one of these; schemas are never inferred. Field names are the
CRM's (``__c`` marks a custom field). Instants arrive as epoch milliseconds in
UTC, business dates as text, and ``landed_at`` is when the page landed.
"""

from __future__ import annotations

ATTRIBUTES = "STRUCT<type: STRING, url: STRING>"

JOB_EXTRACTS = f"""
Id STRING, attributes {ATTRIBUTES}, Name STRING, Job_Number__c STRING, Status__c STRING,
Account__c STRING, Account_Name__c STRING, Record_Type_Name__c STRING, Open_Date__c STRING,
Closed_Date__c STRING, Targeted_Billing_Date__c STRING, Budgeted_Start_Date__c STRING,
Intake_Completed__c BOOLEAN, Intake_Completed_Date__c BIGINT, Invoice_Paid_Date__c BIGINT,
Fee_Amount__c DOUBLE, Fee_Tier__c STRING, Salary_Low__c DOUBLE, Salary_High__c DOUBLE,
Minimum_Pay_Rate__c DOUBLE, Maximum_Pay_Rate__c DOUBLE, FTE__c DOUBLE, Days_Open__c DOUBLE,
Total_Submittals__c DOUBLE, Total_Offers2__c DOUBLE, City__c STRING, State_Area__c STRING,
Regional_Area__c STRING, Industry__c STRING, Job_Owner__c STRING, OwnerId STRING,
Hiring_Manager__c STRING, Contact__c STRING, Compensation_Comments__c STRING,
Challenges_External__c STRING, CreatedById STRING, CreatedDate BIGINT, LastModifiedById STRING,
LastModifiedDate BIGINT, IsDeleted BOOLEAN, landed_at TIMESTAMP
"""

JOB_VERSIONS = """
JOB_ID STRING, NAME STRING, JOB_NUMBER STRING, STATUS STRING, COMPANY STRING, COMPANY_NAME STRING,
RECORD_TYPE_NAME STRING, OPEN_DATE DATE, CLOSED_DATE DATE, TARGETED_BILLING_DATE DATE,
BUDGETED_START_DATE DATE, INTAKE_COMPLETED BOOLEAN, INTAKE_COMPLETED_DATE DATE,
INVOICE_PAID_DATE DATE, FEE_AMOUNT DOUBLE, FEE_TIER STRING, SALARY_LOW DOUBLE, SALARY_MID DOUBLE,
MINIMUM_PAY_RATE DOUBLE, MAXIMUM_PAY_RATE DOUBLE, FTE DOUBLE, DAYS_OPEN DOUBLE,
COUNT_TOTAL_SUBMITTALS DOUBLE, COUNT_TOTAL_OFFERS DOUBLE, CITY STRING, STATE_AREA STRING,
REGIONAL_AREA STRING, INDUSTRY STRING, JOB_OWNER STRING, OWNER_ID STRING, HIRING_MANAGER STRING,
CONTACT STRING, COMPENSATION_COMMENTS STRING, EXTERNAL_CHALLENGES STRING, CREATED_BY_ID STRING,
CREATED_DATE_DT DATE, CREATED_DATE_TS TIMESTAMP_NTZ, LAST_MODIFIED_BY_ID STRING,
LAST_MODIFIED_DATE_DT DATE, LAST_MODIFIED_DATE_TS TIMESTAMP_NTZ, IS_DELETED BOOLEAN,
EFFECTIVE_DATE DATE, END_DATE DATE
"""

PLACEMENT_EXTRACTS = f"""
Id STRING, attributes {ATTRIBUTES}, Name STRING, Job__c STRING, Account__c STRING,
Person_Placed__c STRING, Candidate_Full_Name__c STRING, Billing_Term__c STRING, Fee_Tier__c STRING,
Fee_Amount__c DOUBLE, Fee_Percentage__c DOUBLE, Salary__c DOUBLE, Bill_Rate__c DOUBLE,
Pay_Rate__c DOUBLE, Booking_Date__c STRING, End_Date__c STRING, Assignment_Ended__c BOOLEAN,
Falloff__c BOOLEAN, Fall_Off_Reason__c STRING, Approved_for_Billing__c BOOLEAN,
Billing_Notes__c STRING, Job_Credit__c STRING, Candidate_Credit__c STRING, CreatedById STRING,
CreatedDate BIGINT, LastModifiedById STRING, LastModifiedDate BIGINT, IsDeleted BOOLEAN,
landed_at TIMESTAMP
"""

PLACEMENT_VERSIONS = """
PLACEMENT_ID STRING, PLACEMENT STRING, JOB STRING, COMPANY STRING, PERSON_PLACED STRING,
CANDIDATE_FULL_NAME STRING, BILLING_TERM STRING, FEE_TIER STRING, FEE_AMOUNT DOUBLE,
ACTUAL_FEE_PERCENTAGE DOUBLE, SALARY DOUBLE, BILL_RATE DOUBLE, PAY_RATE DOUBLE, BILLING_DATE DATE,
ASSIGNMENT_END_DATE DATE, ASSIGNMENT_ENDED BOOLEAN, FALLOFF BOOLEAN, FALLOFF_REASON STRING,
APPROVED_FOR_BILLING BOOLEAN, BILLING_NOTES STRING, RECRUITER_CREDIT STRING,
CANDIDATE_CREDIT STRING, CREATED_BY_ID STRING, CREATED_DATE_DT DATE,
CREATED_DATE_TS TIMESTAMP_NTZ, LAST_MODIFIED_BY_ID STRING, LAST_MODIFIED_DATE_DT DATE,
LAST_MODIFIED_DATE_TS TIMESTAMP_NTZ, IS_DELETED BOOLEAN, EFFECTIVE_DATE DATE, END_DATE DATE
"""

USER_EXTRACTS = f"""
Id STRING, attributes {ATTRIBUTES}, Name STRING, Alias STRING, Email STRING, Username STRING,
Title STRING, IsActive BOOLEAN, ProfileId STRING, UserRoleId STRING, ManagerId STRING,
UserType STRING, Phone STRING, MobilePhone STRING, Monthly_Goal__c DOUBLE,
Commission_Eligible__c BOOLEAN, Coach__c STRING, Payroll_Name__c STRING, SmallPhotoUrl STRING,
FullPhotoUrl STRING, CreatedDate BIGINT, LastModifiedDate BIGINT, LastLoginDate BIGINT,
LastPasswordChangeDate BIGINT, LastViewedDate BIGINT, landed_at TIMESTAMP
"""

CONTACT_RECORDS = f"""
Id STRING, attributes {ATTRIBUTES}, Name STRING, Full_Name__c STRING, Email STRING, Phone STRING,
MobilePhone STRING, HomePhone STRING, Title STRING, AccountId STRING, OwnerId STRING,
RecordTypeId STRING, Candidate_Status__c STRING, Candidate_Source__c STRING,
Contact_Source__c STRING, Active__c BOOLEAN, DoNotCall BOOLEAN, HasOptedOutOfEmail BOOLEAN,
EmailBouncedReason STRING, Current_Income__c DOUBLE, Desired_Income__c DOUBLE,
Call_List_Count__c DOUBLE, Home_address_2__c STRING, Regional_Area__c STRING,
State_Area__c STRING, Primary_Background__c STRING, Last_Placement_Date__c STRING,
CreatedById STRING, CreatedDate BIGINT, LastModifiedById STRING, LastModifiedDate BIGINT,
IsDeleted BOOLEAN, landed_at TIMESTAMP
"""

COMPANY_RECORDS = f"""
Id STRING, attributes {ATTRIBUTES}, Name STRING, External_Account_Id__c STRING,
Account_Manager__c STRING, Do_Not_Generate_HRPO_Initial__c BOOLEAN, Industry STRING,
Website STRING, CreatedDate BIGINT, LastModifiedDate BIGINT, LastViewedDate BIGINT
"""

SUBMITTAL_RECORD = f"""STRUCT<attributes: {ATTRIBUTES}, Id: STRING, Name: STRING,
CreatedById: STRING, Job__c: STRING, Account__c: STRING, Rejection_Notes__c: STRING,
Rejection_Notification__c: STRING, Status__c: STRING, Submittal_Contact_Owner__c: STRING,
Submittal__c: STRING, Submitted_By__c: STRING, Number_of_Days_in_Stage__c: DOUBLE,
Stage__c: STRING, Stage_Start_Date__c: STRING, Stage_End_Date__c: STRING, CreatedDate: BIGINT,
CreatedDate__c: STRING>"""

SUBMITTAL_PAGES = f"""
page_id BIGINT, query_locator STRING, page_no INT, totalSize BIGINT, done BOOLEAN,
nextRecordsUrl STRING, landed_at TIMESTAMP, records ARRAY<{SUBMITTAL_RECORD}>
"""

FEE_TIERS = f"""
Id STRING, attributes {ATTRIBUTES}, Name STRING, Tier__c STRING, Quick_Name__c STRING,
Active__c BOOLEAN, Fee_Basis__c STRING, Fee_Amount__c DOUBLE
"""

BILLING_TERMS = f"""
Id STRING, attributes {ATTRIBUTES}, Name STRING, CreatedDate BIGINT, Active__c BOOLEAN
"""

RUN_LOGS = "file_name STRING, line_no BIGINT, line STRING"

JOB_RESPONSES = "response_id BIGINT, landed_at TIMESTAMP, body STRING"

TEXT_JOB_VERSIONS = """
JOB_ID STRING, NAME STRING, JOB_NUMBER STRING, STATUS STRING, COMPANY_NAME STRING, FEE_AMOUNT STRING, SALARY_LOW STRING,
FTE STRING, IS_DELETED STRING, INTAKE_COMPLETED STRING, OPEN_DATE STRING, CLOSED_DATE STRING, CREATED_DATE_TS STRING,
EFFECTIVE_DATE STRING, END_DATE STRING
"""

EVENTS = """
event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING
"""

TABLES = {
    "job_extracts": JOB_EXTRACTS,
    "job_versions": JOB_VERSIONS,
    "placement_extracts": PLACEMENT_EXTRACTS,
    "placement_versions": PLACEMENT_VERSIONS,
    "user_extracts": USER_EXTRACTS,
    "contact_records": CONTACT_RECORDS,
    "company_records": COMPANY_RECORDS,
    "submittal_pages": SUBMITTAL_PAGES,
    "fee_tiers": FEE_TIERS,
    "billing_terms": BILLING_TERMS,
    "run_logs": RUN_LOGS,
    "job_responses": JOB_RESPONSES,
    "text_job_versions": TEXT_JOB_VERSIONS,
    "events": EVENTS,
}


def ddl(name: str) -> str:
    """The declared schema of a table, as one DDL string."""
    return " ".join(TABLES[name].split())
