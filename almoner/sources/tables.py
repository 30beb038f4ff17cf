"""Read raw tables from Parquet or a catalog, and build small tables of job results."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from almoner.functions.text import quoted
from almoner.sources.files import FileSystem
from almoner.sources.schemas import RAW_SCHEMAS

# Pass ``catalog:SCHEMA`` or ``catalog:CATALOG.SCHEMA`` instead of a folder to read the raw tables from a catalog.
CATALOG_PREFIX = "catalog:"


def catalog_name(data_dir: str, table: str) -> str | None:
    """Return a raw table's qualified catalog name, or ``None`` if ``data_dir`` is a folder."""
    return (
        f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table}"
        if data_dir.startswith(CATALOG_PREFIX)
        else None
    )


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a raw table's location: a Parquet file or a folder of Parquet files."""
    if not (name := catalog_name(data_dir, table)):
        return f"{data_dir}/{table}.parquet"
    details = {
        row.col_name: row.data_type
        for row in spark.sql("DESCRIBE EXTENDED IDENTIFIER(?)", [name]).collect()
    }
    if details.get("Provider", "").lower() != "parquet":
        raise ValueError(
            f"{name} is not a table of Parquet files, so a merge or stream cannot follow it."
        )
    return details["Location"]


def table_reference(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a SQL identifier for a raw table that resolves in any session, regardless of its working directory."""
    if name := catalog_name(data_dir, table):
        return name
    return f"parquet.{quoted(FileSystem(spark, data_dir).absolute(table_path(spark, data_dir, table)))}"


def source_scan(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table by name from a folder or a catalog, with its declared schema if it has one."""
    if name := catalog_name(data_dir, table):
        return apply_declared_schema(spark.table(name), table)
    schema = RAW_SCHEMAS.get(table)
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        table_path(spark, data_dir, table)
    )


def apply_declared_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a catalog table's columns to match the declared raw schema, if there is one."""
    if table not in RAW_SCHEMAS:
        return df
    schema = StructType.fromDDL(RAW_SCHEMAS[table])
    return df.select(*schema.names).to(schema)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register a model as a temporary view and read it back by name, as downstream models will."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a typed array literal, sent to the JVM as a single JSON string regardless of its length."""
    json_literal = lit(json.dumps({"items": list(values)}, default=str))
    return from_json(
        json_literal, f"items array<{element_type}>", {"mode": "FAILFAST"}
    )["items"]


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from a few rows, such as load results or model weights.

    Unlike ``createDataFrame``, this starts no Python worker, and the optimizer knows that the result is small.
    """
    return spark.range(0, 1, numPartitions=1).select(
        inline(literal_array(rows, f"struct<{schema}>"))
    )
