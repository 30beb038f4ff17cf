"""Detect and merge duplicate CRM contacts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    struct,
    when,
)

from almoner.functions.giving import money_sum
from almoner.functions.text import trim_to_null, normalize_email, normalize_phone
from almoner.operators.graph import connected_components
from almoner.operators.reshape import union_all
from almoner.operators.similarity import find_single_edit_pairs
from almoner.operators.skew import salted_join, tiled_join
from almoner.plans.crm.gifts import donor_totals
from almoner.sources.scratch import materialize


def build_identity_clusters(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Cluster contact ids linked transitively by shared emails or phones, and total each cluster's giving.

    Contacts that share an email or phone are linked only to the smallest id among them, which yields the same
    connected components as linking all pairs.
    """
    valid_contacts = contacts.filter("contact_id IS NOT NULL")
    # Emails contain an @ and phones only digits, so they can share a column without collisions.
    identifier = explode(array(normalize_email("email"), normalize_phone("phone")))
    contact_identifiers = valid_contacts.select(
        "contact_id", identifier.alias("handle")
    ).dropna()
    shared_identifiers = (
        contact_identifiers.groupBy("handle")
        .agg(
            F.min("contact_id").alias("first_id"), F.max("contact_id").alias("last_id")
        )
        .filter("first_id < last_id")
    )
    edges = salted_join(contact_identifiers, shared_identifiers, ["handle"]).selectExpr(
        "first_id AS source", "contact_id AS target"
    )
    components = connected_components(edges).withColumnRenamed("node", "contact_id")

    members = materialize(
        valid_contacts.select("contact_id")
        .distinct()
        .join(donor_totals(opportunities), "contact_id", "left")
        .join(components, "contact_id", "left")
        .selectExpr(
            "contact_id", "donor_total", "coalesce(component, contact_id) AS cluster"
        )
    )
    clusters = members.groupBy("cluster").agg(
        F.min("contact_id").alias("master_id"),
        count("*").alias("cluster_size"),
        money_sum("donor_total").alias("cluster_amount"),
    )
    return salted_join(members.drop("donor_total"), clusters, ["cluster"]).drop(
        "cluster"
    )


def near_duplicates(contacts: DataFrame) -> DataFrame:
    """Return all contact id pairs with the same postal code and names at most one edit apart.

    Names are deduplicated before comparison. Ids are paired only for matching names, so every generated pair
    belongs in the result.
    """
    name = lower(
        concat(trim_to_null("first_name"), lit(" "), trim_to_null("last_name"))
    )
    contact_names = contacts.select(
        trim_to_null("mailing_postal_code").alias("block"),
        name.alias("text"),
        "contact_id",
    )
    contact_names = materialize(contact_names.dropna().distinct())
    name_counts = contact_names.groupBy("block", "text").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b"
    )
    matches = union_all(exact_matches, find_single_edit_pairs(name_counts))

    match_keys = ["block", "text_a", "text_b"]
    matched_names = matches.withColumn(
        "text", expr("explode(array_distinct(array(text_a, text_b)))")
    )
    matched_contacts = materialize(
        salted_join(contact_names, matched_names, ["block", "text"])
    )
    matched_contacts = salted_join(
        matched_contacts, matched_contacts.groupBy(*match_keys).count(), match_keys
    )
    pairs = tiled_join(
        matched_contacts.filter("text = text_a").selectExpr(
            *match_keys, "count", "contact_id AS one"
        ),
        matched_contacts.filter("text = text_b").selectExpr(
            *match_keys, "count", "contact_id AS other"
        ),
        match_keys,
        group_size="count",
    )
    return (
        pairs.filter("if(text_a = text_b, one < other, one <> other)")
        .groupBy(
            least("one", "other").alias("contact_a"),
            greatest("one", "other").alias("contact_b"),
        )
        .agg(expr("min(int(text_a <> text_b)) AS name_distance"))
    )


def merge_clusters(contacts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Merge each identity cluster into one record with the latest name, email, phone and address.

    Each attribute is selected independently from the most recently created row that has it. All address fields
    come from the same row.
    """

    def get_latest_values(required_col: Column, *columns: str) -> Column:
        return F.max(
            when(
                required_col.isNotNull(), struct("created_date", "contact_id", *columns)
            )
        )

    address_cols = (
        "mailing_city",
        "mailing_state",
        "mailing_postal_code",
        "mailing_country",
    )
    normalized = contacts.withColumns(
        {"email": normalize_email("email"), "phone": normalize_phone("phone")}
    )
    merged = (
        salted_join(normalized, clusters, ["contact_id"])
        .groupBy("master_id", "cluster_size", "cluster_amount")
        .agg(
            get_latest_values(
                trim_to_null("last_name"), "first_name", "last_name"
            ).alias("name"),
            get_latest_values(col("email"), "email")["email"].alias("email"),
            get_latest_values(col("phone"), "phone")["phone"].alias("phone"),
            get_latest_values(trim_to_null("mailing_postal_code"), *address_cols).alias(
                "address"
            ),
        )
    )
    contact_cols = (
        "name.first_name",
        "name.last_name",
        "email",
        "phone",
        *(f"address.{column}" for column in address_cols),
    )
    return merged.select("master_id", *contact_cols, "cluster_size", "cluster_amount")
