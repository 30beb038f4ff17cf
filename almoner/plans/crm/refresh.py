"""Publish the fundraising warehouse as a catalog schema that any session can refresh.

The staging views are published once and always reflect the current raw tables. A refresh needs only the schema name:
it rebuilds both marts from the views and reports revenue changes for downstream users.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from almoner.operators.reshape import union_with_source, union_all
from almoner.plans.crm import staging
from almoner.plans.crm.build import (
    CAMPAIGN_MART,
    DONOR_MART,
    MODEL_KEYS,
    STAGING_VIEWS,
    stage_marts,
)
from almoner.sources.schemas import RAW_SCHEMAS
from almoner.sources.tables import table_reference
from almoner.sources.warehouse import Warehouse

CHANGES_TABLE = "mart_changes"

# The column in each mart used to detect changes between refreshes.
REVENUE_COLUMNS = {
    DONOR_MART: "lifetime_giving_amount",
    CAMPAIGN_MART: "total_revenue_to_date",
}


def publish_staging_views(warehouse: Warehouse, data_dir: str) -> None:
    """Publish the four staging views to the warehouse's catalog schema. Raw tables can be in a folder or a catalog."""
    for table, (view, _) in STAGING_VIEWS.items():
        raw_schema = StructType.fromDDL(RAW_SCHEMAS[table])
        columns = ", ".join(
            f"CAST({raw_name} AS {raw_schema[raw_name].dataType.simpleString()}) AS {staged_name}"
            for raw_name, staged_name in staging.STAGED_COLUMNS[table].items()
        )
        warehouse.entry(view).publish_view(
            f"SELECT {columns} FROM {table_reference(warehouse.spark, data_dir, table)}"
        )


def refresh_marts(
    warehouse: Warehouse, schema: str, as_of: date | None = None
) -> DataFrame:
    """Rebuild both marts in a catalog schema from its staging views, then save and return their ``revenue_changes``.

    All three tables are staged before any is published, so a failed write modifies nothing and loses no change records.
    """
    warehouse = warehouse.in_catalog(schema)
    views = {view: warehouse.entry(view).read() for view, _ in STAGING_VIEWS.values()}
    marts = stage_marts(warehouse, views, as_of)
    changes = {}
    for mart in marts:
        entry = warehouse.entry(mart.table)
        new_df = warehouse.read_version(mart)
        old_df = entry.read() if entry.exists() else new_df.limit(0)
        changes[mart.table] = revenue_changes(
            old_df, new_df, MODEL_KEYS[mart.table], REVENUE_COLUMNS[mart.table]
        )
    for version in [
        warehouse.stage(CHANGES_TABLE, union_with_source(changes, "mart")),
        *marts,
    ]:
        warehouse.publish(version)
    return warehouse.entry(CHANGES_TABLE).read()


def revenue_changes(old: DataFrame, new: DataFrame, key: str, amount: str) -> DataFrame:
    """Diff two mart snapshots by total amount per ID, returning the ``added``, ``removed`` and ``changed`` IDs.

    Null IDs are excluded and null amounts count as 0. The snapshots are unioned and aggregated once to avoid a join.
    """
    combined = union_all(
        old.selectExpr(key, amount, "false AS is_new"),
        new.selectExpr(key, amount, "true AS is_new"),
    )
    agg_exprs = (
        expr(
            f"CAST(sum(coalesce({amount}, 0)) FILTER (WHERE {condition}) AS decimal(38,2)) AS {alias}"
        )
        for condition, alias in (("NOT is_new", "old_amount"), ("is_new", "new_amount"))
    )
    totals = combined.filter(col(key).isNotNull()).groupBy(key).agg(*agg_exprs)
    change_kind = "CASE WHEN old_amount IS NULL THEN 'added' WHEN new_amount IS NULL THEN 'removed' ELSE 'changed' END"
    changes = totals.filter("old_amount IS DISTINCT FROM new_amount")
    return changes.selectExpr(
        f"{key} AS record_id",
        f"{change_kind} AS change_kind",
        "old_amount",
        "new_amount",
    )
