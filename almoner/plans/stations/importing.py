"""Feed ingestion, the station directory, and feed health metrics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from almoner.functions.clock import epoch_seconds
from almoner.functions.giving import count_sum
from almoner.operators.reshape import latest_per_key
from almoner.operators.skew import salted_join
from almoner.plans.stations.feeds import (
    ARRIVAL_ORDER,
    INFORMATION,
    STATUS,
    select_elements,
    parse_documents,
    parse_elements,
)
from almoner.session import run_concurrently
from almoner.sources.scratch import materialize, working_copies
from almoner.sources.warehouse import Warehouse

# Target schema for the imported feed tables.
FEED_SCHEMA = "dc"
ENRICHED_TABLE = f"{FEED_SCHEMA}.station_status_enriched"
QUARANTINE_TABLE = "quarantine.station_documents"

LATEST_INFORMATION_ORDER = ("last_updated", *ARRIVAL_ORDER)


@working_copies()
def feed_import(
    warehouse: Warehouse,
    feed: DataFrame,
    objects: Sequence[str] = (STATUS, INFORMATION),
) -> dict[str, DataFrame]:
    """Stage one table per feed object and a quarantine table of unreadable documents, then publish them all."""
    parsed_df = materialize(parse_elements(feed, objects))
    tables = {
        f"{FEED_SCHEMA}.{name}": select_elements(parsed_df, name) for name in objects
    }
    tables[QUARANTINE_TABLE] = parsed_df.filter("unreadable IS NOT NULL").select(
        "unreadable.*"
    )
    write_steps = (partial(warehouse.stage, table, df) for table, df in tables.items())
    for staged in run_concurrently(warehouse.spark, *write_steps):
        warehouse.publish(staged)
    return {name: warehouse.read(f"{FEED_SCHEMA}.{name}") for name in objects}


def get_latest_attributes(information_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each station's latest information record."""
    attributes_df = information_df.select(
        "station_id", *LATEST_INFORMATION_ORDER, *columns
    )
    return latest_per_key(attributes_df, ["station_id"], LATEST_INFORMATION_ORDER).drop(
        *LATEST_INFORMATION_ORDER
    )


def station_status_enriched(
    status_df: DataFrame, information_df: DataFrame
) -> DataFrame:
    """Enrich each status row with the station's latest name and capacity, and its fill ratio."""
    latest_df = get_latest_attributes(information_df, "name", "capacity")
    status_df = status_df.drop("position", "is_renting")
    fill_ratio = "if(capacity > 0, num_bikes_available / capacity, NULL) AS fill_ratio"
    enriched_df = salted_join(status_df, latest_df, ["station_id"], "left")
    return enriched_df.selectExpr(*status_df.columns, "name", "capacity", fill_ratio)


def build_station_directory(
    status_df: DataFrame, information_df: DataFrame
) -> DataFrame:
    """Return one row per station present in either feed, with its latest attributes."""
    latest_attributes = F.max(
        struct(*LATEST_INFORMATION_ORDER, "name", "capacity", "lat", "lon")
    )
    attributes_df = (
        information_df.filter("station_id IS NOT NULL")
        .groupBy("station_id")
        .agg(
            latest_attributes.alias("newest"),
            count_distinct("capacity").alias("capacities"),
        )
    )
    status_ids_df = (
        status_df.select("station_id")
        .dropna()
        .distinct()
        .withColumn("reports", lit(True))
    )
    return attributes_df.join(status_ids_df, "station_id", "full").selectExpr(
        "station_id",
        "newest.name",
        "newest.capacity",
        "newest.lat",
        "newest.lon",
        "newest IS NOT NULL AS has_information",
        "reports IS NOT NULL AS has_status",
        "coalesce(capacities, 0) AS capacity_values",
    )


def feed_health(feed: DataFrame) -> DataFrame:
    """Report unreadable, empty and duplicate document counts and maximum delay by area, object and fetch date."""
    group_keys = ("area", "object_name", "fetch_date")
    documents_df = parse_documents(feed).selectExpr(
        "area",
        "object_name",
        "fetch_id",
        "fetched_at",
        "date(fetched_at) AS fetch_date",
        "array_size(stations) AS elements",
        "if(stations IS NULL, NULL, last_updated) AS edition",
    )
    versions_df = documents_df.groupBy(*group_keys, "edition").agg(
        count("*").alias("fetches"),
        expr("count_if(elements IS NULL) AS unreadable"),
        expr("count_if(elements = 0) AS empty"),
        F.sum("elements").alias("elements"),
        F.min("fetch_id").alias("first_fetch"),
        F.max(epoch_seconds(col("fetched_at")) - col("edition")).alias("delay"),
    )
    # Every fetch of a document version after the first is a duplicate. Each window partition has one row per day.
    first_fetch_id = F.min("first_fetch").over(
        Window.partitionBy("area", "object_name", "edition")
    )
    duplicate_count = expr(
        "if(edition IS NULL, 0, fetches - bigint(first_fetch = very_first))"
    )
    return (
        versions_df.withColumn("very_first", first_fetch_id)
        .groupBy(*group_keys)
        .agg(
            F.sum("fetches").alias("fetch_count"),
            F.sum("unreadable").alias("unreadable_count"),
            F.sum("empty").alias("empty_count"),
            F.sum(duplicate_count).alias("repeat_count"),
            count_sum("elements").alias("element_count"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
