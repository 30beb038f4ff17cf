"""Executor-side NumPy and Arrow helpers. A batch of texts is one flat array, split into segments by ``offsets``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)

CODE_POINTS = 0x110000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def equal_spans(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Check each pair of non-empty spans from two arrays for element-wise equality."""
    is_equal = (
        left[concat_ranges(left_starts, lengths)]
        == right[concat_ranges(right_starts, lengths)]
    )
    return np.logical_and.reduceat(is_equal, lengths_to_offsets(lengths)[:-1])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including the end offset, as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and offsets of a string or binary array. Nulls are treated as empty."""
    _, offset_buffer, data = (
        values := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and offsets of a string array. Nulls are treated as empty."""
    strings = texts.fill_null("").to_pylist()
    codepoints = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return codepoints, lengths_to_offsets(np.fromiter(map(len, strings), np.int64))


def build_character_mask(character_class: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for a regex character class."""
    all_chars = (
        np.arange(CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(CODE_POINTS, bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the list offsets into ``lists.flatten()``. Null lists are treated as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Batch consecutive segments up to ``max_size`` elements per batch. An oversized segment gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
