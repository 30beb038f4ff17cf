"""Load CRM CSV exports into typed raw tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation

from almoner.operators.quality import approx_distinct_counts, profile_columns
from almoner.operators.reshape import union_with_source
from almoner.session import run_concurrently
from almoner.sources.csv_files import crm_csv_scan
from almoner.sources.scratch import working_copies
from almoner.sources.warehouse import TableVersion, Warehouse


def load_crm_exports(
    warehouse: Warehouse, export_folders: Mapping[str, str]
) -> DataFrame:
    """Overwrite each ``raw.<table>`` from its folder of CSV files and profile the loaded columns.

    The tables reference each other, so a malformed record in any export leaves all of them unchanged.
    """
    observations = {table: Observation() for table in export_folders}

    def stage_table(table: str) -> TableVersion:
        with working_copies():
            df = crm_csv_scan(warehouse.spark, export_folders[table], table)
            return warehouse.stage(
                f"raw.{table}",
                df.observe(observations[table], *approx_distinct_counts(df)),
            )

    for version in run_concurrently(
        warehouse.spark, *(partial(stage_table, table) for table in export_folders)
    ):
        warehouse.publish(version)
    profiles = {
        table: profile_columns(warehouse.read(f"raw.{table}"), obs.get)
        for table, obs in observations.items()
    }
    return union_with_source(profiles, "table_name")
