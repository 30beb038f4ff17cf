"""Parse fetched JSON documents into rows, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, try_variant_get, when

from almoner.functions.json_text import cast_variant, parse_json_strict
from almoner.operators.reshape import with_column_computed_once, latest_per_key
from almoner.operators.skew import spread

STATUS = "station_status"
INFORMATION = "station_information"

# Schema of the ``data.stations`` array elements for each feed object.
ELEMENT_SCHEMAS = {
    STATUS: {
        "station_id": "string",
        "num_bikes_available": "int",
        "num_docks_available": "int",
        "is_renting": "int",
        "last_reported": "bigint",
    },
    INFORMATION: {
        "station_id": "string",
        "name": "string",
        "capacity": "int",
        "lat": "double",
        "lon": "double",
    },
}

# A reading is unique per station and second. If it appears in several documents, keep the one fetched last.
READING_KEY = ("station_id", "last_reported")
ARRIVAL_ORDER = ("fetch_id", "position")

VALID_REPORT_CONDITION = (
    "station_id IS NOT NULL AND last_reported > 0 AND num_bikes_available >= 0"
)


def parse_documents(feed: DataFrame, element_type: str = "variant") -> DataFrame:
    """Add each document's ``last_updated`` and ``stations`` array. ``stations`` is null for malformed documents."""
    documents = with_column_computed_once(
        spread(feed, "fetch_id"),
        "document",
        parse_json_strict(feed.sparkSession, "body"),
    )
    last_updated = cast_variant(
        try_variant_get("document", "$.last_updated", "variant"), "bigint"
    )
    stations = try_variant_get("document", "$.data.stations", f"array<{element_type}>")
    return documents.select(
        *feed.columns, last_updated.alias("last_updated"), stations.alias("stations")
    )


def parse_elements(feed: DataFrame, object_names: Sequence[str]) -> DataFrame:
    """Parse the given objects' documents once, into one row per array element, or a single row if there are none.

    ``fields`` holds the typed element under its object's name. ``unreadable`` holds a malformed document's raw row.
    """
    field_names = dict.fromkeys(
        field for name in object_names for field in ELEMENT_SCHEMAS[name]
    )
    variant_schema = ", ".join(f"{field} variant" for field in field_names)
    documents = parse_documents(
        feed.filter(col("object_name").isin(list(object_names))),
        f"struct<{variant_schema}>",
    )
    documents = with_column_computed_once(documents, "stations", col("stations"))
    documents = documents.withColumn(
        "unreadable", when(col("stations").isNull(), struct(*feed.columns))
    )
    exploded_df = documents.selectExpr(
        "*", "posexplode_outer(stations) AS (position, element)"
    )

    def cast_element(name: str) -> Column:
        schema = ELEMENT_SCHEMAS[name].items()
        fields = (
            cast_variant(col(f"element.{field}"), dtype).alias(field)
            for field, dtype in schema
        )
        return when(col("object_name") == name, struct(*fields)).alias(name)

    typed_df = with_column_computed_once(
        exploded_df, "fields", struct(*map(cast_element, object_names))
    )
    return typed_df.select(
        "object_name", "fetch_id", "last_updated", "position", "fields", "unreadable"
    )


def select_elements(parsed_df: DataFrame, object_name: str) -> DataFrame:
    """Select one object's typed elements from the output of ``parse_elements``, each with its array ``position``."""
    object_rows = parsed_df.filter(col("object_name") == object_name).filter(
        "position IS NOT NULL"
    )
    return object_rows.select(
        "fetch_id", "last_updated", "position", f"fields.{object_name}.*"
    )


def elements(feed: DataFrame, object_name: str) -> DataFrame:
    """Parse one object's well-formed documents and apply ``select_elements``, for jobs that need only that object."""
    return select_elements(parse_elements(feed, [object_name]), object_name)


def parse_status_reports(feed: DataFrame) -> DataFrame:
    """Return the status reports with a valid station ID, timestamp and bike count. May contain duplicates."""
    return elements(feed, STATUS).filter(VALID_REPORT_CONDITION).drop("last_updated")


def readings(feed: DataFrame) -> DataFrame:
    """Return the number of available ``bikes``, deduplicated by station and report timestamp."""
    reports = parse_status_reports(feed).selectExpr(
        *READING_KEY, *ARRIVAL_ORDER, "num_bikes_available AS bikes"
    )
    return latest_per_key(reports, READING_KEY, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)
