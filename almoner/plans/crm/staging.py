"""Staging layer: rename raw CRM columns to the names all models use, without filtering rows or changing values."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from almoner.sources.tables import source_scan

# Columns to stage for each CRM entity, mapped from raw name to staged name.
CONTACT_COLUMNS = {
    "id": "contact_id",
    "firstname": "first_name",
    "lastname": "last_name",
    "email": "email",
    "phone": "phone",
    "mailingcity": "mailing_city",
    "mailingstate": "mailing_state",
    "mailingpostalcode": "mailing_postal_code",
    "mailingcountry": "mailing_country",
    "createddate": "created_date",
}
OPPORTUNITY_COLUMNS = {
    "id": "opportunity_id",
    "contactid": "contact_id",
    "campaignid": "campaign_id",
    "name": "opportunity_name",
    "amount": "amount",
    "closedate": "close_date",
    "stagename": "stage_name",
    "isclosed": "is_closed",
    "iswon": "is_won",
    "type": "opportunity_type",
    "createddate": "created_date",
}
CAMPAIGN_COLUMNS = {
    "id": "campaign_id",
    "name": "campaign_name",
    "type": "campaign_type",
    "status": "campaign_status",
    "startdate": "start_date",
    "enddate": "end_date",
    "actualcost": "actual_cost",
    "description": "description",
    "isactive": "is_active",
    "createddate": "created_date",
}
MEMBER_COLUMNS = {
    "id": "campaign_member_id",
    "campaignid": "campaign_id",
    "contactid": "contact_id",
    "status": "member_status",
    "hasresponded": "has_responded",
    "firstrespondeddate": "first_responded_date",
    "createddate": "created_date",
}
STAGED_COLUMNS = {
    "crm_contact": CONTACT_COLUMNS,
    "crm_opportunity": OPPORTUNITY_COLUMNS,
    "crm_campaign": CAMPAIGN_COLUMNS,
    "crm_campaign_member": MEMBER_COLUMNS,
}


def stage_contacts(raw: DataFrame) -> DataFrame:
    """Stage contacts (donors and prospects)."""
    return _rename_columns(raw, CONTACT_COLUMNS)


def stage_opportunities(raw: DataFrame) -> DataFrame:
    """Stage opportunities (gifts, pledges and lost solicitations)."""
    return _rename_columns(raw, OPPORTUNITY_COLUMNS)


def stage_campaigns(raw: DataFrame) -> DataFrame:
    """Stage fundraising campaigns."""
    return _rename_columns(raw, CAMPAIGN_COLUMNS)


def stage_campaign_members(raw: DataFrame) -> DataFrame:
    """Stage campaign members (contacts solicited in a campaign)."""
    return _rename_columns(raw, MEMBER_COLUMNS)


@dataclass(frozen=True)
class StagedCrm:
    """Staged DataFrames for the CRM tables in a folder. Each table is read lazily on access."""

    spark: SparkSession
    data_dir: str

    @property
    def contacts(self) -> DataFrame:
        return stage_contacts(source_scan(self.spark, self.data_dir, "crm_contact"))

    @property
    def opportunities(self) -> DataFrame:
        return stage_opportunities(
            source_scan(self.spark, self.data_dir, "crm_opportunity")
        )

    @property
    def campaigns(self) -> DataFrame:
        return stage_campaigns(source_scan(self.spark, self.data_dir, "crm_campaign"))

    @property
    def members(self) -> DataFrame:
        return stage_campaign_members(
            source_scan(self.spark, self.data_dir, "crm_campaign_member")
        )


def _rename_columns(raw: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    return raw.selectExpr(
        *(
            f"{raw_name} AS {staged_name}"
            for raw_name, staged_name in column_mapping.items()
        )
    )
