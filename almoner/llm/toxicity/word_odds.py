"""Estimate each word's log-odds of occurring in toxic versus clean documents, using bounded memory.

Each word is counted once per document, along with its stems (its first few bytes). Counts are stored in a count-min
sketch. A word's toxic rate has a Dirichlet prior centred on the rate of the other words that share its longest stem,
which in turn backs off to the next shorter stem. An unseen inflection of an insult therefore scores as an insult,
while a harmless word with the same prefix overrides the prior with its own counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.arrays import GOLDEN_GAMMA, sliding_uint64, mix64, owners
from almoner.llm.tasks import map_batches, slice_text_batches
from almoner.llm.words import TokenizedTexts

STEM_BYTES = (3, 4, 5, 6, 7, 8)

# The weight of each prior, as a pseudo-count of documents.
CONCENTRATION = 5.0

# The sketch has two rows of 2 ** BUCKET_BITS buckets and takes 16 MiB.
BUCKET_BITS = 20
_TOTALS_BUCKET = 2 << BUCKET_BITS


@dataclass(frozen=True)
class WordOdds:
    """Word counts by class. ``counts`` has a clean and a toxic column, and its last row holds the class totals."""

    counts: np.ndarray

    def log_odds(
        self, words: TokenizedTexts, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's log-odds relative to the base rate.

        If ``train_labels`` gives the labels the texts were counted under, exclude each text's own counts
        (leave-one-out).
        """
        indices, inverse, rows = _deduplicate_words(
            words, per_text=train_labels is not None
        )
        word_level, *stem_levels = (
            (has_key, self._look_up(keys, rows[has_key], train_labels))
            for has_key, keys in _keys(words, indices)
        )
        # From the full word down to its shortest stem, each level counts only words the previous one did not cover.
        covered_counts = word_level[1].copy()
        levels = [word_level]
        for has_stem, counts in reversed(stem_levels):
            levels.append((has_stem, np.maximum(counts - covered_counts[has_stem], 0)))
            covered_counts[has_stem] = counts

        base_rate = (self.counts[-1, 1] + 1.0) / (
            self.counts[-1].sum(dtype=float) + 2.0
        )
        toxic_rate = np.full(len(indices), base_rate)
        for idx, counts in reversed(levels):
            toxic_rate[idx] = (counts[:, 1] + CONCENTRATION * toxic_rate[idx]) / (
                counts.sum(axis=1) + CONCENTRATION
            )
        return (_logit(toxic_rate) - _logit(base_rate))[inverse]

    def _look_up(
        self, keys: np.ndarray, rows: np.ndarray, train_labels: np.ndarray | None
    ) -> np.ndarray:
        counts = np.minimum(
            *(self.counts.take(buckets, axis=0) for buckets in _hash_to_buckets(keys))
        ).astype(float)
        if train_labels is not None:
            _, inverse, own_counts = np.unique(
                _salt_keys_by_row(keys, rows), return_inverse=True, return_counts=True
            )
            counts[np.arange(len(keys)), train_labels[rows]] -= own_counts[inverse]
        return np.maximum(counts, 0)


def count_words(examples: DataFrame) -> WordOdds:
    """Count the words in each ``text`` by ``label`` (0 or 1), pre-aggregating within each partition."""
    partial_counts = map_batches(
        examples, _count_partition_words, "place int, count float"
    )
    totals = (
        partial_counts.groupBy("place")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    counts = np.zeros((_TOTALS_BUCKET + 1, 2), np.float32)
    counts.flat[totals["place"].to_numpy()] = totals["count"].to_numpy()
    return WordOdds(counts)


def _count_partition_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * (_TOTALS_BUCKET + 1), np.int64)
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        indices, _, rows = _deduplicate_words(words, per_text=True)
        labels = batch["label"].to_numpy()[rows]
        np.add.at(counts, 2 * _TOTALS_BUCKET + labels, 1)
        for has_key, keys in _keys(words, indices):
            for buckets in _hash_to_buckets(keys):
                np.add.at(counts, 2 * buckets + labels[has_key], 1)
    nonzero = np.flatnonzero(counts)
    yield pa.record_batch(
        {"place": nonzero.astype(np.int32), "count": counts[nonzero].astype(np.float32)}
    )


def _deduplicate_words(
    words: TokenizedTexts, per_text: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index of one occurrence per distinct word, the inverse mapping, and that occurrence's text row."""
    rows = owners(np.diff(words.offsets))
    distinct, inverse = np.unique(
        _salt_keys_by_row(words.hashes, rows) if per_text else words.hashes,
        return_inverse=True,
    )
    occurrences = np.empty(len(distinct), np.int64)
    occurrences[inverse] = np.arange(len(inverse))
    return occurrences, inverse, rows[occurrences]


def _keys(
    words: TokenizedTexts, indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (positions in ``indices``, hashes) for the selected words, then for each stem size, shortest first.

    Each stem size applies only to words longer than the stem.
    """
    yield np.arange(len(indices)), words.hashes[indices]
    prefixes = sliding_uint64(words.data)[words.starts[indices]]
    lengths = words.lengths[indices]
    for size in STEM_BYTES:
        has_stem = np.flatnonzero(lengths > size)
        yield has_stem, mix64((prefixes[has_stem] << (64 - 8 * size)) + GOLDEN_GAMMA)


def _hash_to_buckets(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = keys & ((1 << BUCKET_BITS) - 1)
    high = keys >> (64 - BUCKET_BITS)
    return low.view(np.int64), high.view(np.int64) + (1 << BUCKET_BITS)


def _salt_keys_by_row(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return keys + rows.view(np.uint64) * GOLDEN_GAMMA


def _logit(prob: np.ndarray | float) -> np.ndarray:
    prob = np.clip(prob, 1e-12, 1 - 1e-12)
    return np.log(prob) - np.log1p(-prob)
