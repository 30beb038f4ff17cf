"""Match prospects from account files to CRM contacts by email."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from almoner.functions.giving import to_money, zero_if_null
from almoner.functions.text import normalize_email
from almoner.operators.skew import find_hot_keys, salted_join
from almoner.plans.accounts.inspection import parse_files_by_account
from almoner.plans.accounts.loading import AccountFiles
from almoner.plans.crm.gifts import donor_totals
from almoner.sources.landing import select_fields_by_name


def match_by_email(
    files: AccountFiles,
    account_codes: Sequence[str],
    contacts: DataFrame,
    opportunities: DataFrame,
) -> DataFrame:
    """Return one row per account and email in well-formed files, with the count and total giving of matching contacts."""
    prospects = (
        select_fields_by_name(
            parse_files_by_account(files, account_codes), ["email"], "account_code"
        )
        .groupBy("account_code", normalize_email("email").alias("email"))
        .agg(count("*").alias("record_count"))
        .dropna()
    )
    contact_emails = (
        contacts.select("contact_id", normalize_email("email").alias("email"))
        .dropna()
        .distinct()
    )
    hot_keys = find_hot_keys(contacts, ["contact_id"])
    contacts_by_email = (
        salted_join(
            contact_emails,
            donor_totals(opportunities),
            ["contact_id"],
            "left",
            hot_keys,
        )
        .groupBy("email")
        .agg(
            count("*").alias("owners"),
            F.min("contact_id").alias("contact_id"),
            F.sum("donor_total").alias("amount"),
        )
    )
    return prospects.join(contacts_by_email, "email", "left").select(
        *prospects.columns,
        zero_if_null("owners").alias("contact_count"),
        "contact_id",
        to_money("amount").alias("lifetime_amount"),
    )
