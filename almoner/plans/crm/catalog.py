"""Register and read raw CRM tables in a catalog schema, using the CRM's object names."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.text import quoted
from almoner.sources.files import FileSystem
from almoner.sources.schemas import CRM_TABLES
from almoner.sources.scratch import scratch_path
from almoner.sources.tables import apply_declared_schema, table_path

OBJECT_NAMES = {table: table.removeprefix("crm_") for table in CRM_TABLES}


def register_crm_folder(spark: SparkSession, data_dir: str) -> str:
    """Register a folder's CRM tables as views in a dedicated schema and return its name. No data is copied."""
    folder = FileSystem(spark, data_dir).absolute(data_dir)
    schema = f"crm_raw_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION {{home}}",
        home=scratch_path(spark, schema),
    )
    for table, name in OBJECT_NAMES.items():
        quoted_path = quoted(table_path(spark, folder, table))
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.{quoted_path}"
        )
    return schema


def read_crm_schema(spark: SparkSession, schema: str) -> dict[str, DataFrame]:
    """Read ``contact``, ``opportunity``, ``campaign`` and ``campaign_member`` from a schema, in any storage format."""
    return {
        table: apply_declared_schema(spark.table(f"{schema}.{name}"), table)
        for table, name in OBJECT_NAMES.items()
    }


def is_current_schema(spark: SparkSession, schema: str) -> bool:
    """Return whether unqualified table names resolve to this schema."""
    current_schema = spark.catalog.currentDatabase()
    identifiers = (current_schema, f"{spark.catalog.currentCatalog()}.{current_schema}")
    return schema.replace("`", "").lower() in map(str.lower, identifiers)
