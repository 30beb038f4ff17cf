"""Versioned tables with atomic commits.

Spark's built-in overwrite truncates a table before writing, so a failed job loses the old rows. Here every
write goes to a new folder, and a small version file, committed last, lists the folders that make up the table::

    <root>/<schema>/<table>/_write=00000002-<unique>/part-*.parquet
    <root>/<schema>/<table>/_versions/00000002.json

Earlier versions are not deleted. ``Warehouse.unused_folders`` lists what a retention job may remove.
"""

import dataclasses
import json
from collections.abc import Sequence
from contextlib import suppress
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from almoner.functions.text import quoted
from almoner.sources.catalog import CatalogEntry
from almoner.sources.files import FileSystem, ManagedFolder, escape_glob
from almoner.sources.scratch import scratch_path

WRITE_COLUMN = "_write"

# Compaction threshold: a table is fragmented once a read has to merge more write folders than this.
MAX_FOLDERS = 32


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """Metadata for one snapshot of a table.

    ``batch`` is the highest batch id merged in, and ``label`` identifies the run that wrote the table.
    Both are committed together with the data, so a restarted job can tell what is already done. ``is_private``
    marks a table that is internal to a job and never registered in the catalog.
    """

    table: str
    number: int
    schema: str
    folders: Sequence[str] = ()
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    batch: int | None = None
    label: str | None = None
    is_private: bool = False

    @property
    def columns(self) -> StructType:
        """The table's schema as a ``StructType``."""
        return StructType.fromJson(json.loads(self.schema))

    def holds(self, batch: int | None) -> bool:
        """Return whether the batch has already been merged. Batches must arrive in ascending order."""
        return batch is not None and self.batch is not None and batch <= self.batch

    def extended_by(self, staged: "TableVersion") -> "TableVersion":
        """Return the next version, with a staged write appended to this one."""
        if staged.columns.simpleString() != self.columns.simpleString():
            raise ValueError(
                f"The columns {staged.columns.simpleString()} differ from those of {self.table}."
            )
        batch = self.batch if staged.batch is None else staged.batch
        return dataclasses.replace(
            staged,
            number=self.number + 1,
            folders=[*self.folders, *staged.folders],
            batch=batch,
        )


class Warehouse:
    """Versioned tables under a root folder. If two writers replace a table concurrently, the later commit fails.

    With ``catalog`` set, tables are also registered in Spark's catalog, so that any session can read them by name.
    Unqualified names use ``schema``, falling back to the session's current schema. A single-folder table is registered
    as a catalog table, and a table that spans multiple writes as a view.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: bool = False,
        schema: str | None = None,
    ):
        self.spark = spark
        self.catalog = catalog
        self.schema = schema
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self._last_seen: dict[str, TableVersion] = {}
        self._last_written: dict[str, ManagedFolder] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint folder, for runs with disposable output."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def in_catalog(self, schema: str | None = None) -> "Warehouse":
        """Return a warehouse over the same tables that registers them in the catalog on subsequent writes."""
        return Warehouse(
            self.spark, self.root, catalog=True, schema=schema or self.schema
        )

    def entry(self, table: str) -> CatalogEntry:
        """Return the catalog entry under which a table is registered."""
        *schema, name = table.split(".", 1)
        return CatalogEntry(
            self.spark,
            schema[0] if schema else self.schema or self._current_schema(),
            name,
        )

    def version(self, table: str) -> TableVersion | None:
        """Return the table's current version, or ``None`` if it was never published."""
        latest = self._last_seen.get(table)
        # Version numbers are consecutive, so the cache only needs refreshing if another writer has added the next one.
        if latest is None or self._files.exists(
            self._version_path(table, latest.number + 1)
        ):
            if path := self._files.last_match(self._home(table), "_versions/*.json"):
                latest = self._last_seen[table] = TableVersion(
                    **json.loads(self._files.read_text(path))
                )
        return latest

    def current_version(self, table: str) -> TableVersion:
        """Return the table's current version. Raise ``LookupError`` if the table does not exist."""
        current = self.version(table)
        if current is None:
            raise LookupError(f"There is no table {table} in {self.root}.")
        return current

    def exists(self, table: str) -> bool:
        """Return whether the table has been published."""
        return self.version(table) is not None

    def last_batch(self, table: str) -> int | None:
        """Return the highest batch id committed to the table."""
        current = self.version(table)
        return current.batch if current else None

    def has_batch(self, table: str, batch: int | None) -> bool:
        """Return whether the batch has already been committed to the table."""
        current = self.version(table)
        return current is not None and current.holds(batch)

    def folders(self, table: str) -> list[str]:
        """List the data folders of the current version. A replaced table has exactly one."""
        return self._paths(self.current_version(table))

    def unused_folders(self, table: str) -> list[str]:
        """List the unreferenced folders left by earlier versions and uncommitted writes."""
        active_paths = set(self.folders(table))
        all_paths = self._files.matches(self._home(table), f"{WRITE_COLUMN}=*")
        return [path for path in all_paths if path not in active_paths]

    def read(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """Read the table's current snapshot. Later writes do not change the returned DataFrame.

        ``keys`` filters a keyed table before it is deduplicated to the latest row per key. If Spark knows ``keys`` is
        small, as it does after ``materialize``, it broadcasts it, so unmatched rows are scanned but never shuffled.
        """
        return self.read_version(self.current_version(table), keys)

    def read_version(
        self, version: TableVersion, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a specific version, whether published or only staged."""
        reader = self.spark.read.format(version.file_format).schema(version.columns)
        df = reader.load(
            [escape_glob(path) for path in self._paths(version)],
            basePath=self._home(version.table),
        )
        if keys is not None:
            df = df.join(keys, list(version.key), "semi")
        if version.key and len(version.folders) > 1:
            dedup_window = Window.partitionBy(*version.key).orderBy(desc(WRITE_COLUMN))
            df = df.withColumn(WRITE_COLUMN, row_number().over(dedup_window))
            df = df.filter(f"{WRITE_COLUMN} = 1")
        return df.selectExpr(*map(quoted, version.columns.names))

    def stage(self, table: str, df: DataFrame, **table_options) -> TableVersion:
        """Write a table's next version without making it visible to readers.

        ``table_options`` sets the optional fields of ``TableVersion``.
        """
        current = self.version(table)
        version_number = current.number + 1 if current else 1
        folder = self._last_written[table] = ManagedFolder(
            self.spark, f"{self._home(table)}/{WRITE_COLUMN}={version_number:08d}"
        )
        staged = TableVersion(
            table,
            version_number,
            df.schema.json(),
            [folder.path.rpartition("/")[2]],
            **table_options,
        )
        df.write.format(staged.file_format).partitionBy(list(staged.partition_by)).save(
            folder.path
        )
        return staged

    def publish(self, staged: TableVersion) -> None:
        """Commit a staged version. Raise ``FileExistsError`` if another writer committed first."""
        self._files.create_text(
            self._version_path(staged.table, staged.number),
            json.dumps(dataclasses.asdict(staged)),
        )
        self._last_seen[staged.table] = staged
        if self.catalog and not staged.is_private:
            self._register(staged)

    def replace(self, table: str, df: DataFrame, **table_options) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored rows."""
        staged = self.stage(table, df, **table_options)
        self.publish(staged)
        return self.read_version(staged)

    def append(
        self, table: str, df: DataFrame, batch: int | None = None, **table_options
    ) -> None:
        """Append rows to a table, creating it if needed. Batches that are already committed are skipped.

        On a commit conflict, the commit is retried on top of the other writer's version without rewriting the data.
        The table is then compacted if it exceeds ``MAX_FOLDERS``.
        """
        if self.has_batch(table, batch):
            return
        staged = self.stage(table, df, batch=batch, **table_options)
        while not ((current := self.version(table)) and current.holds(batch)):
            with suppress(FileExistsError):
                self.publish(current.extended_by(staged) if current else staged)
                break
        if len(self.folders(table)) > MAX_FOLDERS:
            with suppress(FileExistsError):
                self.compact(table)

    def upsert(
        self, table: str, df: DataFrame, key: Sequence[str], batch: int | None = None
    ) -> None:
        """Insert or replace rows by key, writing only those rows. ``df`` must have one row per key."""
        self.append(table, df, batch, key=key)

    def compact(self, table: str) -> None:
        """Rewrite a table into a single folder without changing its rows."""
        current = self.current_version(table)
        table_options = {
            name: getattr(current, name) for name in ("file_format", "partition_by")
        }
        compacted = self.stage(table, self.read_version(current), **table_options)
        self.publish(
            dataclasses.replace(
                current, number=current.number + 1, folders=compacted.folders
            )
        )

    def release(self, table: str, label: str) -> None:
        """Truncate a working table and record a label. Its folder is deleted only if this instance wrote it."""
        current = self.current_version(table)
        self.publish(
            dataclasses.replace(
                current, number=current.number + 1, folders=[], label=label
            )
        )
        if folder := self._last_written.pop(table, None):
            folder.remove()

    def _current_schema(self) -> str:
        return self.spark.catalog.currentDatabase()

    def _home(self, table: str) -> str:
        return "/".join(
            [self.root, *(quote(part, safe="") for part in table.split(".", 1))]
        )

    def _version_path(self, table: str, number: int) -> str:
        return f"{self._home(table)}/_versions/{number:08d}.json"

    def _paths(self, version: TableVersion) -> list[str]:
        return [f"{self._home(version.table)}/{folder}" for folder in version.folders]

    def _register(self, version: TableVersion) -> None:
        """Register the version's files in the catalog without copying data."""
        entry = self.entry(version.table)
        paths = self._paths(version)
        if len(paths) == 1:
            entry.publish_table(
                paths[0], version.columns, version.file_format, version.partition_by
            )
            return
        query = " UNION ALL ".join(
            f"SELECT *, {write_index} AS {WRITE_COLUMN} FROM {version.file_format}.{quoted(escape_glob(path))}"
            for write_index, path in enumerate(paths)
        )
        if version.key:
            key = ", ".join(map(quoted, version.key))
            row_number_expr = (
                f"row_number() OVER (PARTITION BY {key} ORDER BY {WRITE_COLUMN} DESC)"
            )
            query = f"SELECT * FROM (SELECT *, {row_number_expr} AS _age FROM ({query})) WHERE _age = 1"
        entry.publish_view(
            f"SELECT {', '.join(map(quoted, version.columns.names))} FROM ({query})"
        )
