"""Build a shard's suffix array by induced sorting (SA-IS: Nong, Zhang and Chan, 2009), and its LCP array."""

import numpy as np

from almoner.llm.arrays import (
    sliding_uint64,
    equal_spans,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int16)
    np.add(data, np.int16(1), out=text[:-1])
    return _sort_suffixes(text, 257)[1:]


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, the longest common prefix (LCP) length of each suffix and its suffix array predecessor.

    When both are preceded by the same byte, the value is one less than at the previous position. Only the remaining,
    irreducible values are computed directly (Kaerkkaeinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    preceding_bytes = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    irreducible = np.flatnonzero(
        preceding_bytes[:size] != preceding_bytes[predecessors]
    )
    ends = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.repeat(
        ends.astype(np.int32), np.diff(irreducible, append=size)
    ) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build the suffix array of ``text``, which must have symbols below ``alphabet_size`` and end in a unique 0."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    sorter = _InducedSorter(text, is_s_type, alphabet_size)

    partially_sorted = sorter.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_indices = np.cumsum(is_lms, dtype=np.int32) - 1
    order = lms_indices[partially_sorted[is_lms[partially_sorted]]]
    names = _name_lms_substrings(text, lms_positions, order)
    num_names = int(names[-1]) + 1
    if num_names < len(lms_positions):
        reduced = np.empty(
            len(lms_positions), np.int16 if num_names < 1 << 15 else np.int32
        )
        reduced[order] = names
        order = _sort_suffixes(reduced, num_names)
    return sorter.induce(lms_positions[order])


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those smaller than the next suffix, as the next differing symbol is larger."""
    starts = run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign ascending integer names to the sorted LMS substrings. Identical substrings share a name."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=len(text) - 1) + 1)[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    differs = np.ones(len(order) - 1, bool)
    differs[same_length] = ~equal_spans(
        text, starts[same_length], text, starts[same_length + 1], lengths[same_length]
    )
    return lengths_to_offsets(differs)


class _InducedSorter:
    """Induces the order of all suffixes of a text from the order of its leftmost S-type (LMS) suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray, alphabet_size: int):
        self._text = text
        self._bounds = lengths_to_offsets(np.bincount(text, minlength=alphabet_size))
        self._holds_larger = np.zeros(len(text), bool)
        self._holds_larger[
            concat_ranges(
                self._bounds[:-1],
                np.bincount(text[~is_s_type], minlength=alphabet_size),
            )
        ] = True
        # For each pass, the bucket of the suffix that starts one position earlier, or -1 if the pass skips it.
        self._forward = np.insert(np.where(is_s_type, -1, text)[:-1], 0, -1)
        self._backward = np.insert(
            np.where(is_s_type, alphabet_size - 1 - text, -1)[:-1], 0, -1
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Place sorted LMS suffixes at their bucket tails, then induce L-type suffixes forward and S-type backward."""
        size, bounds = len(self._text), self._bounds
        suffixes = np.zeros(size, np.int32)
        counts = np.bincount(self._text[sorted_lms], minlength=len(bounds) - 1)
        suffixes[concat_ranges(bounds[1:] - counts, counts)] = sorted_lms
        _induce_pass(suffixes, self._forward, bounds[:-1].copy(), self._holds_larger)
        reversed_suffixes = suffixes[::-1].copy()
        _induce_pass(
            reversed_suffixes,
            self._backward,
            size - bounds[:0:-1],
            ~self._holds_larger[:0:-1],
        )
        return reversed_suffixes[::-1]


def _induce_pass(
    suffixes: np.ndarray,
    preceding_buckets: np.ndarray,
    heads: np.ndarray,
    to_fill: np.ndarray,
) -> None:
    """Scan the array once, appending the text predecessor of each suffix to its bucket.

    All entries before the first unfilled slot are final, so they are processed in one vectorized step.
    """
    unfilled = bytearray(to_fill.tobytes())
    flags = np.frombuffer(unfilled, np.uint8)
    indices = np.arange(len(suffixes))
    cursor = 0
    while (stop := unfilled.find(1, cursor)) >= 0:
        scanned, cursor = suffixes[cursor:stop], stop
        buckets = preceding_buckets.take(scanned)
        inducing = (buckets >= 0).nonzero()[0]
        inducing = inducing.take(buckets.take(inducing).argsort(kind="stable"))
        buckets = buckets.take(inducing).astype(np.intp)
        slots = (
            heads.take(buckets)
            + indices[: len(buckets)]
            - buckets.searchsorted(buckets)
        )
        suffixes[slots] = scanned.take(inducing) - 1
        flags[slots] = 0
        heads[buckets] = slots + 1


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing eight bytes at a time."""
    words = sliding_uint64(data)
    limits = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        difference = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += np.bitwise_count(~difference & (difference - 1)) >> 3
        offset += 8
        active = active[(difference == 0) & (limits[active] > offset)]
    return np.minimum(lengths, limits)
