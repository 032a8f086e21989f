"""Entity specifications: how each CRM object maps to its warehouse table.

A spec lists, in output order, each field's CRM name, warehouse name and
conversion rule, plus the row key, the volatile columns (ignored when deciding
whether a record changed) and whether missing text is stored as ''.

Rules:
    text, double, bool  passed through
    local               epoch ms -> <NAME>_DT (local date) and <NAME>_TS (local wall clock)
    utc_date            epoch ms -> UTC calendar date
    instant             epoch ms -> UTC instant with milliseconds
    date                date text as yyyy-MM-dd, M/d/yyyy or yyyy-MM-dd HH:mm:ss.SSS, else null
    date_iso_us         date text as yyyy-MM-dd or M/d/yyyy, else null
    date_strict         null or valid yyyy-MM-dd, anything else fails the run
"""

from __future__ import annotations

from dataclasses import dataclass, field

VALIDITY = ("EFFECTIVE_DATE", "END_DATE")


@dataclass(frozen=True)
class Field:
    source: str
    target: str
    rule: str = "text"

    def outputs(self) -> tuple[str, ...]:
        if self.rule == "local":
            return (f"{self.target}_DT", f"{self.target}_TS")
        return (self.target,)


@dataclass(frozen=True)
class EntitySpec:
    name: str
    raw_table: str
    fields: tuple[Field, ...]
    key: str
    volatile: tuple[str, ...] = ()
    fill_blank: bool = False
    versioned: bool = False
    stored_table: str | None = None
    modified_field: str = "LastModifiedDate"
    landed_field: str = "landed_at"
    extras: dict = field(default_factory=dict)

    @property
    def source_key(self) -> str:
        return next(f.source for f in self.fields if f.target == self.key)

    @property
    def columns(self) -> tuple[str, ...]:
        """Conformed column names, in order."""
        return tuple(c for f in self.fields for c in f.outputs())

    @property
    def history_columns(self) -> tuple[str, ...]:
        return self.columns + VALIDITY

    @property
    def tracked(self) -> tuple[str, ...]:
        """Columns whose change makes a new version (key, volatile and validity excluded)."""
        return tuple(c for c in self.columns if c != self.key and c not in self.volatile)


def _fields(rows: str) -> tuple[Field, ...]:
    out = []
    for line in rows.strip().splitlines():
        parts = line.split()
        out.append(Field(parts[0], parts[1], parts[2] if len(parts) > 2 else "text"))
    return tuple(out)


JOBS = EntitySpec(
    name="jobs",
    raw_table="job_extracts",
    stored_table="job_versions",
    key="JOB_ID",
    versioned=True,
    volatile=("DAYS_OPEN", "LAST_MODIFIED_BY_ID", "LAST_MODIFIED_DATE_DT", "LAST_MODIFIED_DATE_TS"),
    fields=_fields(
        """
        Id JOB_ID
        Name NAME
        Job_Number__c JOB_NUMBER
        Status__c STATUS
        Account__c COMPANY
        Account_Name__c COMPANY_NAME
        Record_Type_Name__c RECORD_TYPE_NAME
        Open_Date__c OPEN_DATE date_strict
        Closed_Date__c CLOSED_DATE date
        Targeted_Billing_Date__c TARGETED_BILLING_DATE date_strict
        Budgeted_Start_Date__c BUDGETED_START_DATE date
        Intake_Completed__c INTAKE_COMPLETED bool
        Intake_Completed_Date__c INTAKE_COMPLETED_DATE utc_date
        Invoice_Paid_Date__c INVOICE_PAID_DATE utc_date
        Fee_Amount__c FEE_AMOUNT double
        Fee_Tier__c FEE_TIER
        Salary_Low__c SALARY_LOW double
        Salary_High__c SALARY_MID double
        Minimum_Pay_Rate__c MINIMUM_PAY_RATE double
        Maximum_Pay_Rate__c MAXIMUM_PAY_RATE double
        FTE__c FTE double
        Days_Open__c DAYS_OPEN double
        Total_Submittals__c COUNT_TOTAL_SUBMITTALS double
        Total_Offers2__c COUNT_TOTAL_OFFERS double
        City__c CITY
        State_Area__c STATE_AREA
        Regional_Area__c REGIONAL_AREA
        Industry__c INDUSTRY
        Job_Owner__c JOB_OWNER
        OwnerId OWNER_ID
        Hiring_Manager__c HIRING_MANAGER
        Contact__c CONTACT
        Compensation_Comments__c COMPENSATION_COMMENTS
        Challenges_External__c EXTERNAL_CHALLENGES
        CreatedById CREATED_BY_ID
        CreatedDate CREATED_DATE local
        LastModifiedById LAST_MODIFIED_BY_ID
        LastModifiedDate LAST_MODIFIED_DATE local
        IsDeleted IS_DELETED bool
        """
    ),
)

PLACEMENTS = EntitySpec(
    name="placements",
    raw_table="placement_extracts",
    stored_table="placement_versions",
    key="PLACEMENT_ID",
    versioned=True,
    volatile=("LAST_MODIFIED_BY_ID", "LAST_MODIFIED_DATE_DT", "LAST_MODIFIED_DATE_TS"),
    fields=_fields(
        """
        Id PLACEMENT_ID
        Name PLACEMENT
        Job__c JOB
        Account__c COMPANY
        Person_Placed__c PERSON_PLACED
        Candidate_Full_Name__c CANDIDATE_FULL_NAME
        Billing_Term__c BILLING_TERM
        Fee_Tier__c FEE_TIER
        Fee_Amount__c FEE_AMOUNT double
        Fee_Percentage__c ACTUAL_FEE_PERCENTAGE double
        Salary__c SALARY double
        Bill_Rate__c BILL_RATE double
        Pay_Rate__c PAY_RATE double
        Booking_Date__c BILLING_DATE date
        End_Date__c ASSIGNMENT_END_DATE date
        Assignment_Ended__c ASSIGNMENT_ENDED bool
        Falloff__c FALLOFF bool
        Fall_Off_Reason__c FALLOFF_REASON
        Approved_for_Billing__c APPROVED_FOR_BILLING bool
        Billing_Notes__c BILLING_NOTES
        Job_Credit__c RECRUITER_CREDIT
        Candidate_Credit__c CANDIDATE_CREDIT
        CreatedById CREATED_BY_ID
        CreatedDate CREATED_DATE local
        LastModifiedById LAST_MODIFIED_BY_ID
        LastModifiedDate LAST_MODIFIED_DATE local
        IsDeleted IS_DELETED bool
        """
    ),
)

USERS = EntitySpec(
    name="users",
    raw_table="user_extracts",
    key="USER_ID",
    versioned=True,
    fill_blank=True,
    fields=_fields(
        """
        Id USER_ID
        IsActive ACTIVE bool
        Alias ALIAS
        CreatedDate CREATED_DATE local
        Email EMAIL
        LastLoginDate LAST_LOGIN_DATE utc_date
        LastModifiedDate LAST_MODIFIED_DATE local
        LastPasswordChangeDate LAST_PASSWORD_CHANGE_DATE utc_date
        LastViewedDate LAST_VIEWED_DATE utc_date
        MobilePhone MOBILE_PHONE_NUMBER
        Monthly_Goal__c MONTHLY_POINT_GOAL double
        Name NAME
        Payroll_Name__c PAYROLL_NAME
        Phone PHONE
        SmallPhotoUrl PHOTO
        ProfileId PROFILE
        Title TITLE
        FullPhotoUrl FULL_PHOTO
        UserType USER_TYPE
        Username USERNAME
        Commission_Eligible__c COMMISSION_ELIGIBLE bool
        ManagerId MANAGER_ID
        UserRoleId ROLE
        Coach__c COACH_NAME
        """
    ),
)

CONTACTS = EntitySpec(
    name="contacts",
    raw_table="contact_records",
    key="CONTACT_ID",
    fill_blank=True,
    fields=_fields(
        """
        Id CONTACT_ID
        Name NAME
        Full_Name__c FULL_NAME
        Email EMAIL
        Phone PHONE
        MobilePhone MOBILE_PHONE
        HomePhone HOME_PHONE
        Title TITLE
        AccountId COMPANY_ID
        OwnerId CONTACT_OWNER
        RecordTypeId CONTACT_RECORD_TYPE_ID
        Candidate_Status__c CANDIDATE_STATUS
        Candidate_Source__c CANDIDATE_SOURCE
        Contact_Source__c CONTACT_SOURCE
        Active__c ACTIVE bool
        DoNotCall DO_NOT_CALL bool
        HasOptedOutOfEmail EMAIL_OPT_OUT bool
        EmailBouncedReason EMAIL_BOUNCED_REASON
        Current_Income__c CURRENT_INCOME double
        Desired_Income__c DESIRED_INCOME double
        Call_List_Count__c CALL_LIST_COUNT double
        Home_address_2__c HOME_ADDRESS
        Regional_Area__c REGIONAL_AREA
        State_Area__c STATE_AREA
        Primary_Background__c PRIMARY_BACKGROUND
        Last_Placement_Date__c LAST_PLACEMENT_DATE date_iso_us
        CreatedById CREATED_BY
        CreatedDate CREATED_DATE local
        LastModifiedById LAST_MODIFIED_BY
        LastModifiedDate LAST_MODIFIED_DATE local
        IsDeleted IS_DELETED bool
        """
    ),
)

COMPANIES = EntitySpec(
    name="companies",
    raw_table="company_records",
    key="COMPANY_ID",
    fields=_fields(
        """
        Id COMPANY_ID
        Name NAME
        External_Account_Id__c ACCOUNT_ID
        Account_Manager__c ACCOUNT_MANAGER
        Do_Not_Generate_HRPO_Initial__c DO_NOT_GENERATE_HRPO_INITIAL bool
        Industry INDUSTRY
        LastModifiedDate LAST_MODIFIED_DATE local
        LastViewedDate LAST_VIEWED_DATE instant
        Website WEBSITE
        CreatedDate CREATED_DATE local
        """
    ),
)

SUBMITTALS = EntitySpec(
    name="submittals",
    raw_table="submittal_pages",
    key="ID",
    fields=_fields(
        """
        Id ID
        Name NAME
        CreatedById CREATED_BY
        Job__c JOB_ID
        Account__c COMPANY_NAME
        Rejection_Notes__c REJECTION_NOTES
        Rejection_Notification__c REJECTION_REASON
        Status__c ATS_STAGE_STATUS
        Submittal_Contact_Owner__c CANDIDATE_OWNER
        Submittal__c CANDIDATE
        Submitted_By__c SUBMITTED_BY
        Number_of_Days_in_Stage__c NUMBER_OF_DAYS_IN_STAGE double
        Stage__c STAGE
        Stage_Start_Date__c STAGE_START_DATE date
        Stage_End_Date__c STAGE_END_DATE date
        CreatedDate__c CREATED_DATE date
        """
    ),
)

FEE_TIERS = EntitySpec(
    name="fee_tiers",
    raw_table="fee_tiers",
    key="FEETIER_ID",
    fields=_fields(
        """
        Id FEETIER_ID
        Name FEETIER_NAME
        Tier__c FEETIER_TIER
        Quick_Name__c FEETIER_QUICKNAME
        Active__c FEETIER_ACTIVE bool
        Fee_Basis__c FEETIER_FEE_BASIS
        Fee_Amount__c FEETIER_FEE_AMOUNT double
        """
    ),
)

BILLING_TERMS = EntitySpec(
    name="billing_terms",
    raw_table="billing_terms",
    key="BILLING_TERM_ID",
    fields=_fields(
        """
        Id BILLING_TERM_ID
        Name BILLING_TERM_NAME
        CreatedDate BILLING_TERM_CREATED_DATE instant
        Active__c BILLING_TERM_ACTIVE bool
        """
    ),
)

SPECS = {s.name: s for s in (JOBS, PLACEMENTS, USERS, CONTACTS, COMPANIES, SUBMITTALS, FEE_TIERS, BILLING_TERMS)}
