"""Deterministically shuffle a corpus into shards using a Feistel permutation of its row numbers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from almoner.functions.text import quoted
from almoner.llm.arrays import GOLDEN_GAMMA, mix64
from almoner.llm.ordering import with_row_numbers
from almoner.llm.tasks import prepare_workers, make_temp_column_names

FEISTEL_STEPS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)`` that can be evaluated and inverted at any single point.

    A Feistel network permutes the numbers below the next power of four. Cycle walking applies it again until the
    result is below ``size``, which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._encrypt)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (``slot * shards + shard``) back to their row numbers."""
        return self._walk(positions, self._decrypt)

    def _walk(
        self, indices: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = network(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys:
            left, right = right, left ^ (mix64(right ^ key) % self._half)
        return left * self._half + right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys[::-1]:
            left, right = right ^ (mix64(left ^ key) % self._half), left
        return left * self._half + right

    @property
    def _half(self) -> np.uint64:
        return np.uint64(1 << max(1, ((self.size - 1).bit_length() + 1) // 2))

    @property
    def _keys(self) -> np.ndarray:
        return mix64(
            np.arange(1, FEISTEL_STEPS + 1, dtype=np.uint64) * GOLDEN_GAMMA
            + np.uint64(self.seed % 2**64)
        )


def with_shards(documents: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    Rows are numbered by ``doc_id``, nulls first, and assigned round-robin by permuted row number. The result depends
    only on the rows and the seed, not on partitioning. Rows that share an id are ordered by a hash of all their
    values, and duplicate rows each get their own slot.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    [index_col] = make_temp_column_names(documents, "number")
    row_hash = xxhash64(
        *(col(quoted(name)).cast("string") for name in documents.columns)
    )
    numbered, num_rows = with_row_numbers(documents, "doc_id", [row_hash], index_col)
    prepare_workers(documents.sparkSession)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(
            FeistelPermutation(num_rows, seed).forward(row_numbers.to_numpy())
        )

    shard_columns = {
        "shard": (col(index_col) % shards).cast("int"),
        "slot": expr(f"{index_col} DIV {shards}"),
    }
    return (
        numbered.withColumn(index_col, permute(index_col))
        .withColumns(shard_columns)
        .drop(index_col)
    )


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 0,
    rows_per_run: int = 50_000,
) -> None:
    """Write the output of ``with_shards`` as a new Parquet table partitioned by shard.

    Multiple tasks can write to one shard. Each writes whole runs of ``rows_per_run`` consecutive slots, in slot order.
    """
    runs = with_shards(documents, shards, seed).repartition(
        "shard", expr(f"slot DIV {rows_per_run}")
    )
    runs.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
