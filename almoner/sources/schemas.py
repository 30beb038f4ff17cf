"""Declared schemas of the raw tables. Skill sheets have no fixed schema because they have one column per person."""

RAW_SCHEMAS = {
    "crm_contact": (
        "id string, firstname string, lastname string, email string, phone string, mailingcity string, "
        "mailingstate string, mailingpostalcode string, mailingcountry string, createddate timestamp_ntz"
    ),
    "crm_opportunity": (
        "id string, contactid string, campaignid string, name string, amount decimal(18,2), closedate date, "
        "stagename string, isclosed boolean, iswon boolean, type string, createddate timestamp_ntz"
    ),
    "crm_campaign": (
        "id string, name string, type string, status string, startdate date, enddate date, "
        "actualcost decimal(18,2), description string, isactive boolean, createddate timestamp_ntz"
    ),
    "crm_campaign_member": (
        "id string, campaignid string, contactid string, status string, hasresponded boolean, "
        "firstrespondeddate date, createddate timestamp_ntz"
    ),
    "account_roster": "account_code string, client_code string, exported boolean",
    "landed_files": "file_id bigint, file_name string, landed_at timestamp_ntz, content string",
    "client_records": (
        "change_id bigint, client_code string, record_id bigint, amount decimal(18,2), status string, "
        "is_deleted boolean, updated_at timestamp_ntz, synced_at timestamp_ntz"
    ),
    "station_feed": "fetch_id bigint, area string, object_name string, fetched_at timestamp_ntz, body string",
    "org_filings": (
        "filing_id bigint, org_id string, org_name string, tax_year int, revenue decimal(18,2), "
        "expenses decimal(18,2), filed_on date"
    ),
    "org_grants": (
        "grant_id string, org_id string, funder_id string, amount decimal(18,2), awarded_on date, "
        "purpose string"
    ),
    "prospect_signups": (
        "signup_id bigint, full_name string, email string, zip string, phone string, signed_at timestamp_ntz"
    ),
}

CRM_TABLES = ("crm_contact", "crm_opportunity", "crm_campaign", "crm_campaign_member")
