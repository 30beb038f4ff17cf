"""Wu-Manber (1994) multi-pattern search over word tokens."""

from collections.abc import Callable, Iterator

import numpy as np

from almoner.llm.arrays import equal_spans, owners, concat_ranges
from almoner.llm.words import TokenizedTexts, ngram_hashes

BLOCK_WORDS = 3

# The text is split into lanes of this many words, so one vectorized operation advances every lane's cursor.
LANE_WORDS = 128
LANES_PER_SWEEP = 2048

_CHECK_BITS = 32

# Index of the lowest set bit for each byte value, or 8 if no bit is set.
_LOWEST_BIT = np.array(
    [((byte | 256) & -(byte | 256)).bit_length() - 1 for byte in range(256)], np.uint8
)


class PatternTable:
    """Shift table and suffix buckets for patterns of equal ``length`` that begin at ``starts`` in ``words``."""

    def __init__(self, words: TokenizedTexts, starts: np.ndarray, length: int):
        self.words = words
        self.starts = starts
        self.length = length
        max_shift = _max_shift(length)
        self._bits = min(24, max(12, (4 * len(starts) * max_shift).bit_length()))
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(words, starts - shift)] = shift
        keys = self._bucket_keys(words, starts)
        self._patterns = np.argsort(keys)
        self._keys = keys[self._patterns]

    def search(self, text: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, including overlapping ones, as arrays of start positions and pattern indices."""
        for positions in _scan_candidate_positions(
            text, self.length, lambda cursors: self._shifts[self._slots(text, cursors)]
        ):
            keys = self._bucket_keys(text, positions)
            lower_bounds = np.searchsorted(self._keys, keys)
            counts = np.searchsorted(self._keys, keys, "right") - lower_bounds
            yield self._confirmed(
                text,
                positions[owners(counts)],
                self._patterns[concat_ranges(lower_bounds, counts)],
            )

    def _slots(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        return _suffix_hashes(words, starts, self.length) >> (64 - self._bits)

    def _bucket_keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Build sort keys from the suffix bucket and a checksum, avoiding long bucket scans for common suffixes."""
        checksums = ngram_hashes(words.hashes, starts, self.length) >> (
            64 - _CHECK_BITS
        )
        return (self._slots(words, starts) << _CHECK_BITS) | checksums

    def _confirmed(
        self, text: TokenizedTexts, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose words match their pattern byte for byte."""
        for offset in range(self.length if len(positions) else 0):
            text_idx = positions + offset
            pattern_idx = self.starts[pattern_ids] + offset
            # Including the separator after the shorter word also detects length mismatches.
            lengths = (
                np.minimum(text.lengths[text_idx], self.words.lengths[pattern_idx]) + 1
            )
            is_match = equal_spans(
                text.data,
                text.starts[text_idx],
                self.words.data,
                self.words.starts[pattern_idx],
                lengths,
            )
            positions = positions[is_match]
            pattern_ids = pattern_ids[is_match]
        return positions, pattern_ids


class PatternPrefilter:
    """Fixed-size Wu-Manber prefilter for patterns of any number and length, with no false negatives.

    It stores no suffix buckets. The first half of ``cells`` is the shift table, with one byte per slot and one bit
    per shift allowed by the slot's blocks. The second half is a Bloom filter of whole patterns. Prefilters for two
    pattern sets can be merged with bitwise OR.
    """

    def __init__(self, size_bits: int):
        self._bits = size_bits
        self.cells = np.zeros(2 << size_bits, np.uint64)

    def add(self, words: TokenizedTexts, starts: np.ndarray, length: int) -> None:
        """Add the patterns of the given length that begin at ``starts``."""
        for shift in range(min(8, _max_shift(length))):
            self.cells.view(np.uint8)[self._slots(words, starts - shift, length)] |= (
                1 << shift
            )
        np.bitwise_or.at(self.cells, *self._filter_bits(words, starts, length))

    def candidates(self, text: TokenizedTexts, length: int) -> Iterator[np.ndarray]:
        """Yield the start positions of all windows of the given length that may match a pattern."""
        shift_masks = self.cells.view(np.uint8)
        shifts = np.minimum(_LOWEST_BIT, min(8, _max_shift(length)))
        for positions in _scan_candidate_positions(
            text,
            length,
            lambda cursors: shifts[shift_masks[self._slots(text, cursors, length)]],
        ):
            cell_idx, bloom_masks = self._filter_bits(text, positions, length)
            yield positions[self.cells[cell_idx] & bloom_masks == bloom_masks]

    def _slots(
        self, words: TokenizedTexts, starts: np.ndarray, length: int
    ) -> np.ndarray:
        return _suffix_hashes(words, starts, length) >> (64 - 3 - self._bits)

    def _filter_bits(
        self, words: TokenizedTexts, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = ngram_hashes(words.hashes, starts, length)
        bloom_masks = np.bitwise_or.reduce(
            [1 << ((hashes >> offset) & 63) for offset in (0, 6, 12, 18)]
        )
        return (1 << self._bits) + (hashes >> (64 - self._bits)), bloom_masks


def _scan_candidate_positions(
    text: TokenizedTexts, length: int, get_shifts: Callable[[np.ndarray], np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield, per sweep, the window positions whose last block may end a pattern. Most other positions are skipped."""
    num_windows = len(text.hashes) - length + 1
    sweep_size = LANE_WORDS * LANES_PER_SWEEP
    for sweep_start in range(0, num_windows, sweep_size):
        cursors = np.arange(
            sweep_start, min(sweep_start + sweep_size, num_windows), LANE_WORDS
        )
        lane_ends = np.minimum(cursors + LANE_WORDS, num_windows)
        candidates = []
        while len(cursors):
            shifts = get_shifts(cursors)
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        yield np.concatenate(candidates)


def _suffix_hashes(
    words: TokenizedTexts, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the last block of each window that begins at ``starts``."""
    block_size = length - _max_shift(length) + 1
    return ngram_hashes(words.hashes, starts + length - block_size, block_size)


def _max_shift(length: int) -> int:
    return length - min(BLOCK_WORDS, (length + 1) // 2) + 1
