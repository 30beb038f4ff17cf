"""Entry points for the contact deduplication and record linkage jobs."""

from pyspark.sql import DataFrame, SparkSession

from almoner.plans.accounts.loading import resolve_input_files
from almoner.plans.accounts.roster import read_account_codes
from almoner.plans.contacts import duplicates, linkage, prospects
from almoner.plans.crm.staging import StagedCrm
from almoner.sources.tables import source_scan
from almoner.sources.warehouse import Warehouse


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts linked by shared emails or phones, and total each cluster's giving."""
    crm = StagedCrm(spark, data_dir)
    return duplicates.build_identity_clusters(crm.contacts, crm.opportunities)


def merged_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the contacts in each identity cluster into one record to avoid duplicate mailings."""
    crm = StagedCrm(spark, data_dir)
    return duplicates.merge_clusters(
        crm.contacts,
        duplicates.build_identity_clusters(crm.contacts, crm.opportunities),
    )


def duplicate_contact_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate contacts by fuzzy matching names within each postal code."""
    return duplicates.near_duplicates(StagedCrm(spark, data_dir).contacts)


def prospect_contact_match(
    spark: SparkSession, data_dir: str, drop_folder: str | None = None
) -> DataFrame:
    """Match the prospects in each account's files to CRM contacts by email."""
    crm = StagedCrm(spark, data_dir)
    files = resolve_input_files(spark, data_dir, drop_folder)
    return prospects.match_by_email(
        files, read_account_codes(spark, data_dir), crm.contacts, crm.opportunities
    )


def learned_person_linkage(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Link prospects to CRM contacts with a learned model that tolerates typos, initials and missing fields."""
    warehouse = warehouse or Warehouse.scratch(spark)
    prospect_records = linkage.file_prospects(
        resolve_input_files(spark, data_dir, drop_folder)
    )
    return linkage.link_prospects(
        warehouse, prospect_records, StagedCrm(spark, data_dir).contacts
    )


def signup_contact_match(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Link each sign-up to its contact, if any, avoiding false matches to other household members."""
    warehouse = warehouse or Warehouse.scratch(spark)
    contacts = StagedCrm(spark, data_dir).contacts
    signups = source_scan(spark, data_dir, "prospect_signups")
    return linkage.link_prospects(
        warehouse, signups, contacts, linkage.SIGNUP_MODEL_TABLE
    )
