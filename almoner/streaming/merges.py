"""Incremental merges from a raw table, in time-ordered batches that commit independently.

Spark's file source tracks new files and delivers them as one micro-batch. Its time range is divided into ticks, and
each merge batch's ID is derived from its last tick. A target's committed batch IDs therefore identify the rows it
contains, so a resumed run can safely split the rest of the micro-batch at different boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, lit, when

from almoner.functions.clock import epoch_seconds, moment
from almoner.sources.arrivals import SourceRewritten, prepare_stream_folder
from almoner.sources.file_scans import FileScan, strip_scheme
from almoner.sources.files import FileSystem, escape_glob
from almoner.sources.scratch import working_copies
from almoner.sources.tables import source_scan
from almoner.sources.warehouse import Warehouse
from almoner.streaming.runner import checkpoint_folder, folder_stream, run_available_now

TICKS = 1 << 20


@dataclass(frozen=True)
class TimedMerge:
    """Merge new rows from a raw table into ``targets`` in time order.

    ``merge_batch`` writes rows to all ``targets`` under a batch ID, skipping targets that have already committed it.
    ``prepare`` filters or projects the raw rows as part of the scan. Rows with a null timestamp are merged first.
    If ``since`` is set, they form a separate initial batch together with any rows before ``since``.
    """

    warehouse: Warehouse
    targets: Sequence[str]
    merge_batch: Callable[[Warehouse, DataFrame, int], None]
    time_column: str
    batches: int
    since: datetime | None = None
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def catch_up(self, data_dir: str, table: str) -> None:
        """Merge all rows that have landed since the last run. This operation is idempotent."""
        spark = self.warehouse.spark
        folder = prepare_stream_folder(self.warehouse, data_dir, table)
        checkpoint = checkpoint_folder(self.warehouse, self.targets[0])
        self._check_history(folder, checkpoint)
        writer = self.prepare(
            folder_stream(spark, folder, table)
        ).writeStream.foreachBatch(self._merge_delivery)
        run_available_now(spark, writer.option("checkpointLocation", checkpoint))
        if not all(map(self.warehouse.exists, self.targets)):
            self.merge_batch(
                self.warehouse,
                self.prepare(source_scan(spark, data_dir, table)).limit(0),
                -1,
            )

    def _merge_delivery(self, df: DataFrame, micro_batch_id: int) -> None:
        event_time = col(self.time_column)
        event_ts = when(
            event_time >= moment(self.since or datetime.min), epoch_seconds(event_time)
        )
        min_ts, max_ts = df.agg(F.min(event_ts), F.max(event_ts)).first()
        fraction = (
            lit(1) if min_ts == max_ts else (event_ts - min_ts) / (max_ts - min_ts)
        )
        tick = when(event_ts.isNull(), 0).otherwise(
            greatest(ceil(fraction * TICKS), lit(1))
        )
        num_batches = 1 if min_ts == max_ts else self.batches
        boundaries = {
            TICKS * i // num_batches
            for i in range(0 if self.since else 1, num_batches + 1)
        }

        # A batch committed to only some of the targets is retried with its original boundaries.
        base_id = micro_batch_id * (TICKS + 1)
        committed_ticks = [
            -1 if batch_id is None else max(batch_id - base_id, -1)
            for batch_id in self._last_batches()
        ]
        for lower, upper in pairwise(
            sorted(
                {*committed_ticks, *(b for b in boundaries if b > max(committed_ticks))}
            )
        ):
            with working_copies():
                self.merge_batch(
                    self.warehouse,
                    df.filter(tick.between(lower + 1, upper)),
                    base_id + upper,
                )

    def _check_history(self, folder: str, checkpoint: str) -> None:
        """Raise if rewritten source files or a missing checkpoint would cause merged rows to be reprocessed."""
        spark = self.warehouse.spark
        source_log = f"{checkpoint}/sources/0"
        if FileSystem(spark, source_log).exists(source_log):
            processed_files = (
                spark.read.schema("path string, timestamp bigint")
                .json(escape_glob(source_log))
                .dropna()
            )
            current_files = FileScan(
                spark, escape_glob(folder), recursiveFileLookup=True
            ).files()
            processed_files = processed_files.select(
                strip_scheme("path"), expr("timestamp DIV 1000")
            )
            if changed_file := processed_files.subtract(
                current_files.select(strip_scheme("path"), "modified")
            ).first():
                raise SourceRewritten(changed_file[0])
        elif any(
            batch_id is not None and batch_id >= 0 for batch_id in self._last_batches()
        ):
            raise RuntimeError(
                f"{self.targets[0]} has rows, but {checkpoint} is missing. Use a new warehouse."
            )

    def _last_batches(self) -> list[int | None]:
        return [self.warehouse.last_batch(target) for target in self.targets]
