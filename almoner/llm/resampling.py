"""Select documents that resemble a target corpus using importance resampling (DSIR; Xie et al., 2023).

Both corpora are modelled as word n-gram counts hashed into a fixed number of buckets. A document's log importance
weight is the sum of the target-to-source log probability ratios of its n-grams. Gumbel top-k sampling then selects
documents without replacement, in proportion to their weights.

Log values are fixed-point integers (thousandths), so sums and ranks do not depend on how the rows are partitioned.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    concat_ws,
    conv,
    floor,
    isnull,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from almoner.llm.arrays import struct_array
from almoner.llm.ordering import with_row_numbers
from almoner.llm.tasks import (
    batch_udf,
    map_batches,
    slice_text_batches,
    make_temp_column_names,
    whole_text,
    with_struct_fields,
)
from almoner.sources.scratch import materialize

LOG_SCALE = 1000

# One count per bucket is collected to the driver, and one log ratio per bucket is broadcast.
MAX_BUCKETS = 1 << 22

# Longer texts are tokenized in chunks to avoid holding all their words in memory at once.
PIECE_BYTES = 1 << 20

# Relative error of the approximate quantile used as a score cutoff. Documents below the cutoff are not sorted.
QUANTILE_ERROR = 0.001

# Lowercases ASCII letters and maps word separators to spaces. Non-ASCII bytes are unchanged.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hashing for n-grams of ``shortest`` to ``longest`` words, joined by one space and bucketed by CRC-32.

    A word is a sequence of ASCII digits, ASCII letters and non-ASCII characters. Only A to Z are lowercased.
    """

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"N-grams need 1 <= shortest <= longest, and from 1 to {MAX_BUCKETS} buckets."
            )

    def checksums(self, text: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield each text chunk's word count and the checksums of the n-grams that end in that chunk."""
        carryover: list[bytes] = []
        for chunk in _split_into_chunks(text.translate(_NORMALIZATION_TABLE)):
            words = carryover + chunk.split()
            ngram_crcs = []
            running_crcs = list(map(zlib.crc32, words))
            for length in range(1, self.longest + 1):
                if length > 1:
                    # CRC-32 is incremental, so each n-gram's checksum continues from that of its prefix.
                    running_crcs = list(
                        map(
                            zlib.crc32,
                            words[length - 1 :],
                            map(zlib.crc32, repeat(b" "), running_crcs),
                        )
                    )
                if length >= self.shortest:
                    ngram_crcs += running_crcs[max(0, len(carryover) - length + 1) :]
            yield len(words) - len(carryover), ngram_crcs
            carryover = words[max(0, len(words) - self.longest + 1) :]

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the n-grams per bucket in one partition."""
        bucket_counts: Counter[int] = Counter()
        for batch in slice_text_batches(batches, PIECE_BYTES):
            checksum_counts: Counter[int] = Counter()
            for text in batch["text"].to_pylist():
                for _, checksums in self.checksums(text):
                    checksum_counts.update(checksums)
                    if len(checksum_counts) > PIECE_BYTES:
                        self._empty_into(bucket_counts, checksum_counts)
            self._empty_into(bucket_counts, checksum_counts)
        yield pa.record_batch(
            {
                "bucket": pa.array(bucket_counts, pa.int64()),
                "count": pa.array(bucket_counts.values(), pa.int64()),
            }
        )

    def _empty_into(
        self, bucket_counts: Counter[int], checksum_counts: Counter[int]
    ) -> None:
        for checksum, count in checksum_counts.items():
            bucket_counts[checksum % self.buckets] += count
        checksum_counts.clear()


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket target-to-source log probability ratios (``gains``), scaled by ``LOG_SCALE`` and rounded down."""

    ngrams: HashedNgrams
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Compute ``n_words``, ``n_features`` and ``weight`` for each text, given as UTF-8 bytes."""
        sums = np.zeros((len(texts), 3), np.int64)
        for row, text in zip(sums, texts.to_pylist()):
            for num_words, checksums in self.ngrams.checksums(text):
                buckets = np.array(checksums, np.int64) % self.ngrams.buckets
                row += num_words, len(buckets), self.gains.take(buckets).sum()
        return struct_array(
            n_words=sums[:, 0], n_features=sums[:, 1], weight=sums[:, 2]
        )


def fit_importance_model(
    source: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit the model on n-gram counts from the full ``text`` of both tables, repeats included, with add-one smoothing.

    Counts are pre-aggregated per partition, so shuffle size is bounded by the bucket count regardless of word skew. A
    table with no words yields a uniform distribution.
    """
    source_counts, target_counts = (
        _bucket_counts(texts, ngrams) + 1 for texts in (source, target)
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        ngrams,
        np.array(
            [math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios], np.int64
        ),
    )


def with_importance_weights(documents: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the features' log ratios. All are 0 for null text."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "struct<n_words: bigint, n_features: bigint, weight: bigint>"
    return with_struct_fields(
        documents,
        batch_udf(lambda texts: broadcast_model.value.weigh(texts), schema)(
            _text_bytes()
        ),
    )


def with_sample_ranks(
    weighted: DataFrame, percent: float = 10, seed: int = 0, min_words: int = 20
) -> DataFrame:
    """Add ``score`` (weight plus Gumbel noise) and the 1-based sample ``rank``, which is null for unsampled rows.

    Samples ``percent`` of the rows with at least ``min_words`` words, rounded down. The noise depends only on the seed
    and ``doc_id``. Ties go to the smaller id; a null id is hashed as the empty string and sorts last. Duplicate rows
    are ranked individually. The input is materialized once, and few rows beyond the sampled ones are shuffled.
    """
    if not 0 <= percent <= 100:
        raise ValueError("Between 0 and 100 percent of the documents can be drawn.")
    scored = materialize(
        weighted.drop("rank").withColumn("score", col("weight") + _gumbel_noise(seed))
    )
    is_eligible = col("n_words") >= min_words
    cutoff_quantile = max(0.0, 1 - percent / 100 - 2 * QUANTILE_ERROR)
    cutoff_expr = approx_percentile("score", cutoff_quantile, round(1 / QUANTILE_ERROR))
    num_eligible, cutoff_score = (
        scored.filter(is_eligible).agg(F.count("*"), cutoff_expr).first()
    )
    is_candidate = is_eligible & (col("score") >= (cutoff_score or 0))

    [sort_col] = make_temp_column_names(scored, "order")
    candidates = scored.filter(is_candidate).withColumn(sort_col, -col("score"))
    numbered, _ = with_row_numbers(
        candidates, sort_col, [isnull("doc_id"), col("doc_id")], "rank"
    )
    rank = when(
        col("rank") < num_eligible * Fraction(str(percent)) // 100, col("rank") + 1
    )
    unranked = scored.filter(~is_candidate).withColumn("rank", lit(None).cast("bigint"))
    return numbered.withColumn("rank", rank).drop(sort_col).union(unranked)


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: float = 10,
    seed: int = 0,
    min_words: int = 20,
    ngrams: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Weight documents against the target and return those sampled by ``with_sample_ranks``, with the added columns."""
    weighted = with_importance_weights(
        documents, fit_importance_model(documents, target, ngrams)
    )
    return with_sample_ranks(weighted, percent, seed, min_words).filter(
        col("rank").isNotNull()
    )


def _bucket_counts(texts: DataFrame, ngrams: HashedNgrams) -> np.ndarray:
    partial_counts = map_batches(
        texts.select(_text_bytes().alias("text")),
        ngrams.count,
        "bucket bigint, count bigint",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(ngrams.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-LOG_SCALE * ln(-ln(uniform)))


def _text_bytes() -> Column:
    return whole_text().cast("binary")


def _split_into_chunks(normalized: bytes) -> Iterator[bytes]:
    """Split normalized text at word boundaries into chunks of about ``PIECE_BYTES``."""
    start = 0
    while start < len(normalized):
        end = normalized.find(b" ", start + PIECE_BYTES) + 1 or len(normalized)
        yield normalized[start:end]
        start = end
