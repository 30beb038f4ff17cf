"""Publish completed datasets to the Spark catalog so any session can read them by name.

``saveAsTable`` drops a table before writing the new rows, so a failed write loses the old data. Here the data is fully
written before it is registered in the catalog. All tables are external, so replacing one deletes no files.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table
from pyspark.sql.types import StructType

from almoner.functions.text import quoted

# Prefix of a published table's comment. It is followed by a hash of the table's columns, format and partitioning.
PUBLISHED_MARKER = "Published by almoner, layout"


class TableNameConflict(RuntimeError):
    """Raised when the name belongs to a table this library did not publish, so replacing it could lose data."""


@dataclass(frozen=True)
class CatalogEntry:
    """A schema-qualified table or view name in the session catalog. The schema is created on first publish."""

    spark: SparkSession
    schema: str
    name: str

    def __str__(self) -> str:
        return f"{self._quoted_schema}.{quoted(self.name)}"

    def exists(self) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(str(self))

    def read(self) -> DataFrame:
        """Read the current data, refreshing the table first because the session caches its location."""
        self.spark.catalog.refreshTable(str(self))
        return self.spark.table(str(self))

    def publish_view(self, query: str) -> None:
        """Publish the query as a persistent view. An existing view is replaced atomically."""

        def create_view(entry: CatalogEntry) -> None:
            self.spark.sql(f"CREATE OR REPLACE VIEW {entry} AS {query}")

        existing = self._replaceable()
        if existing is None or _object_type(existing) == "VIEW":
            create_view(self)
        else:
            self._swap(existing, "VIEW", create_view)

    def publish_table(
        self,
        folder: str,
        table_schema: StructType,
        file_format: str,
        partition_by: Sequence[str],
    ) -> None:
        """Register a folder as an external table, with its partitions and its size and row count statistics.

        An unpartitioned table with an unchanged layout is repointed to the new folder atomically. Any other is created
        under a staging name and renamed, so the table is briefly missing but never exposes partial data.
        """
        layout_ddl = f"({table_schema.toNullable().toDDL()}) USING {file_format}"
        if partition_by:
            layout_ddl += f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        comment = (
            f"{PUBLISHED_MARKER} {hashlib.sha256(layout_ddl.encode()).hexdigest()[:16]}"
        )
        location = "'" + folder.replace("\\", "\\\\").replace("'", "\\'") + "'"

        def create_table(entry: CatalogEntry) -> None:
            # Disable globbing so Spark does not treat brackets in the location as wildcards.
            clauses = f"OPTIONS ('__globPaths__' 'false') LOCATION {location} COMMENT '{comment}'"
            self.spark.sql(f"CREATE TABLE {entry} {layout_ddl} {clauses}")
            if partition_by:
                self.spark.catalog.recoverPartitions(str(entry))
            self.spark.sql(f"ANALYZE TABLE {entry} COMPUTE STATISTICS")

        existing = self._replaceable()
        if (
            existing is not None
            and existing.description == comment
            and not partition_by
        ):
            self.spark.sql(f"ALTER TABLE {self} SET LOCATION {location}")
            self.spark.sql(f"ANALYZE TABLE {self} COMPUTE STATISTICS")
        else:
            self._swap(existing, "TABLE", create_table)

    @property
    def _quoted_schema(self) -> str:
        return ".".join(map(quoted, self.schema.split(".")))

    def _replaceable(self) -> Table | None:
        """Return the existing object, if any. Raise ``TableNameConflict`` for a table not published by this library."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._quoted_schema}")
        if not self.exists():
            return None
        existing = self.spark.catalog.getTable(str(self))
        is_published = existing.tableType == "EXTERNAL" and (
            existing.description or ""
        ).startswith(PUBLISHED_MARKER)
        if not (is_published or _object_type(existing) == "VIEW"):
            raise TableNameConflict(
                f"The table {self} was not published by this library. Use another schema."
            )
        return existing

    def _swap(
        self,
        existing: Table | None,
        object_type: str,
        create: Callable[["CatalogEntry"], None],
    ) -> None:
        """Create a staging object and rename it into place. On failure, roll back to the existing object."""
        staging, backup = (
            replace(self, name=f"{self.name}_{uuid.uuid4().hex[:12]}") for _ in range(2)
        )
        try:
            create(staging)
            if existing is not None:
                self.spark.sql(
                    f"ALTER {_object_type(existing)} {self} RENAME TO {backup}"
                )
            self.spark.sql(f"ALTER {object_type} {staging} RENAME TO {self}")
        except BaseException:
            if backup.exists() and not self.exists():
                self.spark.sql(
                    f"ALTER {_object_type(existing)} {backup} RENAME TO {self}"
                )
            self.spark.sql(f"DROP {object_type} IF EXISTS {staging}")
            raise
        if existing is not None:
            self.spark.sql(f"DROP {_object_type(existing)} {backup}")


def _object_type(table: Table) -> str:
    return "VIEW" if table.tableType == "VIEW" else "TABLE"
