"""Document fingerprints based on polynomial prefix hashes.

A text's prefix array gives the hash of any span in constant time, so spans can be compared without scanning them
and the longest common extension of two positions can be found by binary search. Positions are zero-based, and
positions and lengths are in code points. The hashes resist accidental collisions but are not cryptographically secure.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from almoner.llm.arrays import code_points, owners, concat_ranges, struct_array
from almoner.llm.tasks import batch_udf, whole_text

# The three largest primes below 2**32, and an arbitrary base for each. Together they give a 96-bit hash.
MODULI = np.array([[4294967291], [4294967279], [4294967231]], np.uint64)
BASES = np.array([[2718281828], [3141592653], [1618033988]], np.uint64)

# Block size, in code points, for comparing two texts between their common prefix and suffix.
BLOCK_LENGTH = 32

COMPARISON_SCHEMA = (
    "struct<fingerprint: string, other_fingerprint: string, common_prefix: bigint, common_suffix: bigint, "
    "likeness: double>"
)


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. Methods take and return one value per text."""

    def __init__(self, texts: pa.Array):
        chars, offsets = code_points(texts)
        self.lengths = np.diff(offsets)
        self._starts = offsets[:-1]
        self._size = len(chars)
        self._powers = _powers(max(18, self._size.bit_length()))
        # Sums of fewer than 2**32 residues cannot overflow, so the modulo is deferred until a span is hashed.
        self._sums = np.zeros((len(MODULI), self._size + 1), np.uint64)
        terms = self._sums[:, 1:]
        np.multiply(self._powers[:, : self._size], chars + np.uint64(1), out=terms)
        terms -= terms // MODULI * MODULI
        np.cumsum(terms, axis=1, out=terms)
        inverses = [
            [pow(int(base), -self._size, int(modulus))]
            for base, modulus in zip(BASES.flat, MODULI.flat)
        ]
        self._inverse_power = np.array(inverses, np.uint64)

    def spans(
        self,
        starts: np.ndarray | int,
        lengths: np.ndarray | int,
        rows: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return position-independent span hashes per modulus, for all texts or ``rows``. Spans must be in bounds."""
        absolute_starts = (
            self._starts if rows is None else self._starts[rows]
        ) + starts
        shifted = (
            self._sums[:, absolute_starts + lengths] - self._sums[:, absolute_starts]
        ) % MODULI
        return (
            shifted
            * self._powers[:, self._size - absolute_starts]
            % MODULI
            * self._inverse_power
            % MODULI
        )

    def fingerprints(self) -> pa.Array:
        """Encode each text's length and hashes as 32 hexadecimal digits."""
        parts = np.vstack(
            [self.lengths.astype(np.uint64), self.spans(0, self.lengths)]
        ).T.astype(">u4")
        return pa.array([row.tobytes().hex() for row in parts], pa.string())

    def common_extensions(
        self, starts: np.ndarray, other: "PrefixHashes", other_starts: np.ndarray
    ) -> np.ndarray:
        """Return the length of each text pair's longest common extension from the given positions."""
        max_lengths = np.minimum(self.lengths - starts, other.lengths - other_starts)
        return _search_longest_match(
            max_lengths,
            lambda length: self.spans(starts, length)
            == other.spans(other_starts, length),
        )

    def common_suffixes(
        self, other: "PrefixHashes", max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of each text pair's longest common suffix, capped at ``max_lengths``."""

        def hashes_match(length: np.ndarray) -> np.ndarray:
            return self.spans(self.lengths - length, length) == other.spans(
                other.lengths - length, length
            )

        return _search_longest_match(max_lengths, hashes_match)

    def common_blocks(
        self,
        other: "PrefixHashes",
        prefix_lengths: np.ndarray,
        suffix_lengths: np.ndarray,
    ) -> np.ndarray:
        """Count the full blocks between prefix and suffix that match when the texts are left- or right-aligned."""
        counts = (
            np.minimum(self.lengths, other.lengths) - prefix_lengths - suffix_lengths
        ) // BLOCK_LENGTH
        rows = owners(counts)
        starts = prefix_lengths[rows] + BLOCK_LENGTH * concat_ranges(0, counts)
        length_diff = (other.lengths - self.lengths)[rows]
        # Blocks are taken from the shorter text, so the count is symmetric.
        alignments = (starts, starts), (
            starts - np.minimum(length_diff, 0),
            starts + np.maximum(length_diff, 0),
        )
        matches = [
            self.spans(self_starts, BLOCK_LENGTH, rows)
            == other.spans(other_starts, BLOCK_LENGTH, rows)
            for self_starts, other_starts in alignments
        ]
        return np.bincount(
            rows[np.all(matches, axis=1).any(axis=0)], minlength=len(counts)
        )


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` of each full text. Equal texts have equal fingerprints, and null is treated as empty."""
    fingerprint_udf = batch_udf(
        lambda texts: PrefixHashes(texts).fingerprints(), "string"
    )
    return documents.withColumn("fingerprint", fingerprint_udf(whole_text()))


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Compare ``text`` with each of ``others`` using prefix hashes, returning an array of ``COMPARISON_SCHEMA``.

    The common suffix never overlaps the common prefix. ``likeness`` is the fraction of the longer text covered by the
    prefix, the suffix and the ``common_blocks`` between them, so matches after a mismatch still count. It is 1 if and
    only if the texts are equal, including empty or null texts.
    """
    return batch_udf(_compare_batch, f"array<{COMPARISON_SCHEMA}>")(
        *map(whole_text, (text, *others))
    )


def longest_common_extension(
    text: Column | str, start: Column, other: Column | str, other_start: Column
) -> Column:
    """Return the match length in code points from the given positions, or 0 if either is null or out of bounds."""
    positions = (
        coalesce(position.cast("bigint"), lit(-1)) for position in (start, other_start)
    )
    return batch_udf(_compute_extensions, "bigint")(
        whole_text(text), whole_text(other), *positions
    )


def spans_equal(
    text: Column | str,
    start: Column,
    other: Column | str,
    other_start: Column,
    length: Column,
) -> Column:
    """Check whether two spans of the given length are equal. An out-of-bounds span never matches."""
    return longest_common_extension(text, start, other, other_start) >= length


def _compare_batch(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
    hashes, results = PrefixHashes(texts), []
    fingerprints = hashes.fingerprints()
    for other_hashes in map(PrefixHashes, other_texts):
        prefix_lengths = hashes.common_extensions(0, other_hashes, 0)
        suffix_lengths = hashes.common_suffixes(
            other_hashes,
            np.minimum(hashes.lengths, other_hashes.lengths) - prefix_lengths,
        )
        matched_lengths = (
            prefix_lengths
            + suffix_lengths
            + BLOCK_LENGTH
            * hashes.common_blocks(other_hashes, prefix_lengths, suffix_lengths)
        )
        max_lengths = np.maximum(hashes.lengths, other_hashes.lengths)
        results.append(
            struct_array(
                fingerprint=fingerprints,
                other_fingerprint=other_hashes.fingerprints(),
                common_prefix=prefix_lengths,
                common_suffix=suffix_lengths,
                likeness=np.divide(
                    matched_lengths,
                    max_lengths,
                    out=np.ones(len(texts)),
                    where=max_lengths > 0,
                ),
            )
        )
    row_major_indices = (
        np.arange(len(results) * len(texts)).reshape(len(results), -1).T.ravel()
    )
    offsets = pa.array(range(0, len(row_major_indices) + 1, len(results)), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(results).take(row_major_indices)
    )


def _compute_extensions(
    texts: pa.Array, other_texts: pa.Array, starts: pa.Array, other_starts: pa.Array
) -> pa.Array:
    def normalize_positions(hashes: PrefixHashes, positions: np.ndarray) -> np.ndarray:
        return np.where(
            (positions < 0) | (positions > hashes.lengths), hashes.lengths, positions
        )

    left = PrefixHashes(texts)
    right = PrefixHashes(other_texts)
    left_positions = normalize_positions(left, starts.to_numpy())
    right_positions = normalize_positions(right, other_starts.to_numpy())
    return pa.array(left.common_extensions(left_positions, right, right_positions))


def _search_longest_match(
    max_lengths: np.ndarray, hashes_match: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Binary search for the greatest lengths at which the hashes match for all moduli."""
    low = np.zeros_like(max_lengths)
    high = max_lengths
    while np.any(low < high):
        middle = (low + high + 1) // 2
        matches = hashes_match(middle).all(axis=0)
        low = np.where(matches, middle, low)
        high = np.where(matches, high, middle - 1)
    return low


@lru_cache(maxsize=3)
def _powers(doublings: int) -> np.ndarray:
    """Return the first ``2**doublings`` modular powers of each base."""
    powers, factor = np.ones_like(BASES), BASES
    for _ in range(doublings):
        powers = np.hstack([powers, powers * factor % MODULI])
        factor = factor * factor % MODULI
    return powers
