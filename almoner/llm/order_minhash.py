"""Order MinHash sketches (Marcais, DeBlasio, Pandey and Kingsford, 2019) and the edit similarity they approximate."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from almoner.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from almoner.llm.words import TokenizedTexts, ngram_hashes

# Prevents rounding errors from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class OrderMinHash:
    """A text similarity measure and the sketch used to find candidate pairs.

    A text is represented as a sequence of shingles of ``shingle_words`` words; a shorter text with at least one word is
    a single shingle. The edit similarity of two sequences is the fraction of all their shingles matched by the best
    alignment. Without reordering, a similarity s equals a Jaccard index of s / (2 - s): 0.8 gives 2/3, and 8/9 gives
    0.8. Reordering lowers the similarity.

    Each of the ``signatures`` hashes the ``sampled`` lowest-ranked shingles in text order. At the default threshold, a
    pair collides on a given signature with probability about 0.3, and on none with probability about 1 in 75,000.

    Changing a word changes every shingle that contains it, so the defaults allow scattered edits to about 4% of words,
    and ``shingle_words=2`` allows 10%. Alignment takes one pass over both texts, plus time quadratic in the number of
    shared but reordered shingles: seconds, if ten thousand words of a book were moved.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sampled: int = 3
    signatures: int = 32

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sampled, self.signatures) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all counts must be positive."
            )

    @property
    def matched_share(self) -> float:
        """The minimum number of matches between similar sequences, as a fraction of their combined length."""
        return self.threshold / 2 - TOLERANCE

    @property
    def length_ratio(self) -> float:
        """The minimum ratio of the shorter to the longer length for two similar sequences."""
        return self.matched_share / (1 - self.matched_share)

    @property
    def unmatched_share(self) -> float:
        """The maximum edit distance between similar sequences, as a fraction of their combined length."""
        return 1 - 2 * self.matched_share

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the hashes of each text's shingles, in text order."""
        words = TokenizedTexts(texts)
        padding = self.shingle_words - 1
        word_counts = np.diff(words.offsets)
        starts = lengths_to_offsets(word_counts + padding)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = words.hashes
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        hashes = ngram_hashes(
            padded, concat_ranges(starts[:-1], shingle_counts), self.shingle_words
        )
        return np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1])

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``signatures`` and a ``content`` digest of its shingles, or its bytes if it has none."""
        salts = mix64(np.arange(1, self.signatures + 1, dtype=np.uint64))
        multipliers = salts.astype(np.uint32)[:, None] | 1
        samples = np.zeros((len(texts), self.signatures, self.sampled), np.uint64)
        digests = []
        has_words = np.zeros(len(texts), bool)
        for row, shingles in enumerate(self.shingles(texts)):
            digests.append(
                xxhash.xxh3_128_digest(
                    shingles if len(shingles) else texts[row].as_py().encode()
                )
            )
            if len(shingles):
                occurrence_hashes = _hash_with_occurrence(shingles)
                positions = _bottom_k_positions(
                    occurrence_hashes.astype(np.uint32) * multipliers, self.sampled
                )
                samples[row, :, : positions.shape[1]], has_words[row] = (
                    occurrence_hashes[positions],
                    True,
                )
        flat_samples = samples[has_words].ravel()
        hashes = ngram_hashes(
            flat_samples, np.arange(0, len(flat_samples), self.sampled), self.sampled
        )
        salted = (hashes.reshape(-1, self.signatures) ^ salts).ravel().view(np.int64)
        signatures = list_array(lengths_to_offsets(has_words * self.signatures), salted)
        return struct_array(
            content=pa.array(digests, pa.binary()), signatures=signatures
        )

    def labelled_shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set, with a distinct hash for each occurrence of a repeated shingle."""
        return pa.array(
            [
                _hash_with_occurrence(shingles).view(np.int64)
                for shingles in self.shingles(texts)
            ],
            pa.list_(pa.int64()),
        )

    def are_similar(self, texts: pa.Array, others: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the similarity threshold."""
        return pa.array(
            list(map(self._aligns, self.shingles(texts), self.shingles(others))),
            pa.bool_(),
        )

    def distances(self, centres: pa.Array, texts: pa.Array) -> pa.Array:
        """Return each pair's shingle edit distance, capped at twice that allowed for a near duplicate of the centre.

        The cap depends only on the centre, so the triangle inequality still holds: the distance between two texts is
        at least the difference between their distances from the same centre.
        """

        def capped_distance(centre: np.ndarray, text: np.ndarray) -> int:
            return _pruned_edit_distance(
                centre, text, int(4 * self.unmatched_share * len(centre))
            )

        return pa.array(
            list(map(capped_distance, self.shingles(centres), self.shingles(texts))),
            pa.int64(),
        )

    def _aligns(self, left: np.ndarray, right: np.ndarray) -> bool:
        total_length = len(left) + len(right)
        max_distance = total_length - 2 * math.ceil(self.matched_share * total_length)
        return _pruned_edit_distance(left, right, max_distance) <= max_distance


def banded_edit_distance(left: np.ndarray, right: np.ndarray, max_distance: int) -> int:
    """Return the insertion/deletion edit distance between two sequences, capped at ``max_distance + 1``.

    After each edit, track the furthest-reaching point on every diagonal (Ukkonen, 1985) from which the final diagonal
    is still reachable. Time and memory depend on the band width rather than on the product of the lengths.
    """
    final_diagonal = len(left) - len(right)
    diagonals = np.zeros(1, np.int64)
    furthest = np.zeros(1, np.int64)
    for edits in range(max_distance + 1):
        in_band = np.abs(diagonals - final_diagonal) <= max_distance - edits
        diagonals = diagonals[in_band]
        furthest = furthest[in_band]
        if not len(diagonals):
            break
        _extend_diagonals(left, right, diagonals, furthest)
        if np.any((furthest >= len(left)) & (furthest - diagonals >= len(right))):
            return edits
        diagonals = np.append(diagonals - 1, diagonals[-1] + 1)
        furthest = np.maximum(np.append(furthest, 0), np.append(0, furthest + 1))
    return max_distance + 1


def _pruned_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> int:
    """Compute ``banded_edit_distance``, first narrowing the band by removing shingles found on only one side."""
    if abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    shared_left = left[_isin(left, right)]
    shared_right = right[_isin(right, left)]
    num_removed = len(left) + len(right) - len(shared_left) - len(shared_right)
    return num_removed + banded_edit_distance(
        shared_left, shared_right, max_distance - num_removed
    )


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, diagonals: np.ndarray, furthest: np.ndarray
) -> None:
    """Advance ``furthest``, each diagonal's position in ``left``, in place while the sequences match."""
    ends = np.minimum(len(left), len(right) + diagonals)
    stride = 1
    active = np.flatnonzero(furthest < ends)
    while len(active):
        lookahead = furthest[active, None] + np.arange(stride)
        matches = left.take(lookahead, mode="clip") == right.take(
            lookahead - diagonals[active, None], mode="clip"
        )
        match_lengths = np.logical_and.accumulate(
            matches & (lookahead < ends[active, None]), axis=1
        ).sum(axis=1)
        furthest[active] += match_lengths
        active = active[match_lengths == stride]
        stride = min(32 * stride, len(left), 1 + (1 << 18) // max(1, len(active)))


def _isin(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    sorted_others = np.sort(others)
    return sorted_others.take(sorted_others.searchsorted(values), mode="clip") == values


def _hash_with_occurrence(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of previous occurrences."""
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[order] = np.arange(len(shingles)) - ordered.searchsorted(ordered)
    return mix64(shingles + occurrence * GOLDEN_GAMMA)


def _bottom_k_positions(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the positions of each row's ``k`` lowest ranks, in ascending order. Modifies ``ranks`` in place."""
    rows, positions = np.arange(len(ranks)), []
    for _ in range(min(k, ranks.shape[1])):
        positions.append(ranks.argmin(axis=1))
        ranks[rows, positions[-1]] = 0xFFFFFFFF
    return np.sort(positions, axis=0).T
