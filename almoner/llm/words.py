"""Tokenize a batch of texts into words.

A word is a run of ASCII digits, ASCII letters and any non-ASCII characters. Only A to Z are lowercased.
"""

import numpy as np
import pyarrow as pa

from almoner.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    utf8_bytes,
)

# Maps each byte to its lowercase form, or to 0 if it is a word separator.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class TokenizedTexts:
    """Word ``starts`` and ``lengths`` in the normalized ``data``, word ``hashes``, and per-text word ``offsets``."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8_bytes(texts)
        delimited = b"\0".join(
            [b"", *(data[start:end] for start, end in zip(offsets, offsets[1:])), b""]
        )
        self.data = np.frombuffer(delimited.translate(_NORMALIZATION_TABLE), np.uint8)
        is_word_byte = self.data != 0
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(
            self.starts, offsets + np.arange(1, len(offsets) + 1)
        )
        self.hashes = self._hashes()

    def _hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its eight-byte chunks, each salted with its offset."""
        counts = (self.lengths + 7) >> 3
        word_idx = owners(counts)
        offsets = concat_ranges(0, counts) << 3
        chunks = sliding_uint64(self.data)[self.starts[word_idx] + offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offsets, 8)]
        return np.add.reduceat(
            mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(counts)[:-1],
        )


def ngram_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` consecutive words at each start index."""
    combined = hashes[starts]
    for offset in range(1, length):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset:][starts]
    return mix64(combined)
