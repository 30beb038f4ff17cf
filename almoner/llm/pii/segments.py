"""Candidate segment generation and segment-level feature extraction."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, lru_cache
from struct import Struct

import numpy as np
from xxhash import xxh3_64_intdigest

from almoner.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_FIRST,
    binary_array,
    build_character_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from almoner.llm.pii.patterns import LUHN_DOUBLED, extract_digits

TextChunk = tuple[str, int, int]

MAX_ENTITY_TOKENS = 16
FEATURE_BITS = 17
LONG_CODE_LENGTH = 16

# Longer tokens bypass the feature cache to limit its memory use.
MAX_CACHED_TOKEN_LENGTH = 256

# Words that precede or form part of a PII entity.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Monsieur",
    "Madame",
    "Señor",
    "Señora",
)
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "key")
NAME_PARTICLES = (
    "al",
    "bin",
    "da",
    "de",
    "del",
    "den",
    "der",
    "di",
    "du",
    "la",
    "le",
    "ten",
    "van",
    "von",
    "zu",
)
STREET_WORDS = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Drive",
    "Boulevard",
    "Way",
    "Place",
    "Court",
)

# Most entities contain a cue, such as a digit or a title, or follow one within this many tokens. This is an ordinary
# weighted feature, not a hard filter.
CUE_TOKENS = 3

# Words whose role is more informative than their surface form.
_TOKEN_ROLES = {
    **dict.fromkeys(map(str.lower, TITLES), "<title>"),
    **dict.fromkeys(SECRET_NAMES, "<secret>"),
    **dict.fromkeys(map(str.lower, STREET_WORDS), "<street>"),
    **dict.fromkeys(NAME_PARTICLES, "<particle>"),
    "at": "<at>",
    "dot": "<dot>",
}
_MARKER_TOKENS = ("@", "<at>", "<dot>", ":", "<street>")
_CUE_WORDS = frozenset(
    (*map(str.lower, TITLES), *SECRET_NAMES, "@", "at", "dot", "name")
)

_HASH, _TRAITS = Struct("Q"), Struct("9Q")
_POWERS = np.cumprod(np.full(8, GOLDEN_GAMMA))
_ZERO = np.zeros(1, np.uint8)

# Cardinality of each per-span count, in the order used by ``tally_features``.
_COUNT_FEATURE_SHAPE = (2, 3, 41, 2, 2, 2, 32)


@dataclass(frozen=True)
class FeatureGrids:
    """Hashed features, keyed by template, for the spans that start in a token range.

    Each grid has one cell per span, indexed by ``[length - 1, first token]``. Token indices are relative to the start
    of the range.

    Attributes:
        whole: Full-span features. Only these templates are hashed for every cell.
        opening: Features hashed per first token for each of a few variants, paired with each span's variant index.
            Higher indices are clipped to the last variant.
        closing: Features hashed per last token.
        tallies: Grid of each span's column index in ``tally_features``.
    """

    whole: dict[int, np.ndarray]
    opening: dict[int, tuple[np.ndarray, np.ndarray]]
    closing: dict[int, np.ndarray]
    tallies: np.ndarray

    def picked(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Gather the features of the given segments, with one row per template and one column per segment."""
        cell_indices = np.ravel_multi_index((last - first, first), self.tallies.shape)

        def gather(grid: np.ndarray) -> np.ndarray:
            """Look up each segment's cell, clipping indices because a constant grid may have only one cell."""
            return grid.take(cell_indices, mode="clip")

        rows = {template: gather(grid) for template, grid in self.whole.items()}
        for template, (variants, variant_index) in self.opening.items():
            rows[template] = variants[
                np.minimum(gather(variant_index), len(variants) - 1), first
            ]
        rows |= {
            template: features[last] for template, features in self.closing.items()
        }
        rows |= {
            template: features.take(gather(self.tallies))
            for template, features in tally_features().items()
        }
        return np.array([rows[template] for template in sorted(rows)])

    def ceilings(self, weights: np.ndarray, count_weights: np.ndarray) -> np.ndarray:
        """Return a grid of upper bounds on span scores, using the highest-weight variant of each opening feature."""
        bounds = count_weights.take(self.tallies)
        bounds += sum(
            weights.take(variants).max(axis=0) for variants, _ in self.opening.values()
        )
        bounds += _last_token_grid(
            sum(map(weights.take, self.closing.values())), bounds.shape[1]
        )
        for grid in self.whole.values():
            bounds += weights.take(grid)
        return bounds


class Lattice:
    """The tokens of several text chunks in one sequence, with an empty boundary token before and after each chunk.

    A token is a run of letters, combining marks and digits, or any other single non-whitespace character. A segment is
    a span of up to ``MAX_ENTITY_TOKENS`` tokens within one chunk, identified by its first and last token indices.
    """

    def __init__(self, chunks: Iterable[TextChunk]):
        chunks = list(chunks)
        parts = [text[start:end] for text, start, end in chunks]
        joined = " ".join(["", *parts, ""])
        boundaries = lengths_to_offsets([len(part) + 1 for part in parts])
        starts, ends, self._entry = _tokens(joined, boundaries)
        unique_indices = np.zeros(self._entry.max() + 1, np.int64)
        unique_indices[self._entry] = np.arange(len(starts))
        unique_offsets = zip(
            starts[unique_indices].tolist(), ends[unique_indices].tolist()
        )
        packed_features = b"".join(
            [_encode_token_features(joined[start:end]) for start, end in unique_offsets]
        )
        self._traits = np.frombuffer(packed_features, np.uint64).reshape(
            len(unique_indices), -1
        )

        is_boundary = starts == ends
        is_word = (self._traits[:, 3] > 0)[self._entry]
        self.stretch = np.cumsum(is_boundary) - 1
        self.position = (
            np.arange(len(starts)) - np.flatnonzero(is_boundary)[self.stretch]
        )
        self._is_joined = np.append(
            False, (starts[1:] == ends[:-1]) & ~is_boundary[:-1] & ~is_boundary[1:]
        )
        self._latest_word = self._entry[
            np.maximum.accumulate(np.arange(len(starts)) * (is_word | is_boundary))
        ]
        shift = (np.array([*(start for _, start, _ in chunks), 0]) - boundaries - 1)[
            self.stretch
        ]
        self.starts = starts + shift
        self.ends = ends + shift

    def segments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token indices of every segment."""
        counts = np.minimum(self.position, MAX_ENTITY_TOKENS)
        last = np.repeat(np.arange(len(counts)), counts)
        return last - concat_ranges(0, counts), last

    def features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the hashed features of the given segments, with one row per template and one column per segment."""
        return self.feature_grids(0, len(self.position)).picked(first, last)

    def feature_grids(self, start: int, stop: int) -> FeatureGrids:
        """Compute features for spans starting in ``[start, stop)``. Spans with a boundary token are not segments."""
        lookback = max(CUE_TOKENS, 2)
        window = np.arange(start - lookback, stop + MAX_ENTITY_TOKENS + 1).clip(
            0, len(self.position) - 1
        )
        current, latest = (
            self._traits.take(ids[window], axis=0).T
            for ids in (self._entry, self._latest_word)
        )
        word, shape, kind, is_word, is_cue, marker, digit_count, *luhn = current.copy()
        is_joined = self._is_joined[window]
        latest_word, _, latest_kind = latest[:3]

        def first(values: np.ndarray, offset: int = 0) -> np.ndarray:
            return values[lookback + offset :][: stop - start]

        def last_1d(values: np.ndarray, offset: int = 0) -> np.ndarray:
            return values[lookback + offset :][: stop - start + MAX_ENTITY_TOKENS - 1]

        def last(values: np.ndarray, offset: int = 0) -> np.ndarray:
            return _last_token_grid(last_1d(values, offset), stop - start)

        def sum_spans(values: np.ndarray, dtype: type = np.uint8) -> np.ndarray:
            """Sum the values in each span. Each result must fit in ``dtype``, but the prefix sums may overflow."""
            prefix_sums = values.astype(dtype).cumsum(dtype=dtype)
            return last(prefix_sums) - first(prefix_sums, -1) if values.any() else _ZERO

        def hash_spans(symbols: np.ndarray) -> np.ndarray:
            """Hash each span's token symbols and spacing by extending a shorter span's hash one token to the left."""
            rows = [symbols]
            join_flags = is_joined.astype(np.uint64)
            for length in range(1, MAX_ENTITY_TOKENS):
                rows.append(
                    symbols[:-length]
                    + mix64(rows[-1][1:] + join_flags[1 : len(rows[-1])])
                )
            return np.array([first(row) for row in rows])

        n_tokens, n_spaces, n_words, n_cues = map(
            sum_spans, (np.ones_like(is_joined), ~is_joined, is_word, is_cue)
        )
        markers = sum_spans(marker, np.uint32)
        n_digits = sum_spans(digit_count, np.uint32).clip(0, 40).astype(np.uint8)
        # Luhn status: 0 = wrong digit count for a card number, 1 = invalid checksum, 2 = valid checksum.
        luhn_status = _ZERO
        has_card_length = (n_digits >= 13) & (n_digits <= 19)
        if has_card_length.any():
            is_odd = lengths_to_offsets(digit_count) % 2 == 1
            even, odd = (
                sum_spans(np.where(is_odd[:-1], luhn[1 - parity], luhn[parity]) % 10)
                for parity in (0, 1)
            )
            luhn_status = has_card_length.astype(np.uint8)
            luhn_status[has_card_length] += (
                np.where(last(is_odd, 1), odd, even)[has_card_length] % 10 == 0
            )
        has_space = n_spaces > 0
        size_bits = np.frexp(
            last(self.ends[window].astype(float))
            - first(self.starts[window].astype(float))
        )[1]
        shapes = hash_spans(shape)
        classes = hash_spans(kind)
        joined_left = first(is_joined)
        joined_right = last(is_joined, 1)
        # The span ends mid-value if more than a trailing punctuation mark follows it without whitespace.
        ends_mid_value = joined_right & (
            last(is_joined, 2) | last(is_word + digit_count > 0, 1)
        )
        follows_cue = (
            sum(first(is_cue, -offset) for offset in range(1, CUE_TOKENS + 1)) > 0
        )
        variant = np.arange(4)[:, None]
        return FeatureGrids(
            whole={
                2: _hash_feature(2, shapes, luhn_status),
                3: _hash_feature(3, classes, luhn_status),
                4: _hash_feature(4, classes, joined_left, joined_right, luhn_status),
                5: _hash_feature(5, n_tokens, n_spaces, n_words, luhn_status),
                8: _hash_feature(8, markers, has_space),
                11: _hash_feature(11, first(kind), last(kind), has_space),
                16: _hash_feature(16, first(kind, -1), first(kind, -2), classes),
            },
            opening={
                9: (
                    _hash_feature(
                        9,
                        first(shape),
                        joined_left,
                        first(kind, -1),
                        variant[: luhn_status.max() + 1],
                    ),
                    luhn_status,
                ),
                12: (_hash_feature(12, first(word))[None], _ZERO),
                14: (_hash_feature(14, first(word, -1), variant[:2]), n_spaces),
                15: (
                    _hash_feature(15, first(latest_word, -1), first(kind, -1), variant),
                    n_spaces,
                ),
                18: (_hash_feature(18, first(word * is_cue), follows_cue)[None], _ZERO),
                19: (
                    _hash_feature(
                        19,
                        first(latest_kind, -1),
                        first(kind, -1),
                        *np.divmod(variant, 2),
                    ),
                    _flat_index((2, 2), has_space, ends_mid_value),
                ),
            },
            closing={
                10: _hash_feature(
                    10,
                    last_1d(shape),
                    last_1d(is_joined, 1),
                    last_1d(kind, 1),
                    last_1d(is_joined, 2),
                ),
                13: _hash_feature(13, last_1d(word)),
                20: _hash_feature(
                    20,
                    last_1d(kind, 1),
                    last_1d(kind, 2),
                    last_1d(is_joined, 1),
                    last_1d(is_joined, 2),
                ),
            },
            tallies=_flat_index(
                _COUNT_FEATURE_SHAPE,
                follows_cue,
                luhn_status,
                n_digits,
                n_cues > 0,
                n_words > 0,
                has_space,
                size_bits,
            ),
        )


@cache
def tally_features() -> dict[int, np.ndarray]:
    """Precompute the count-based features, keyed by template, for every combination of per-span counts."""
    follows_cue, luhn_status, n_digits, has_cue, has_word, has_space, size_bits = (
        np.indices(_COUNT_FEATURE_SHAPE, sparse=True)
    )
    features = {
        1: _hash_feature(1, _ZERO),
        6: _hash_feature(6, n_digits, has_word, luhn_status),
        7: _hash_feature(7, size_bits - 1, has_space, np.minimum(n_digits, 3)),
        17: _hash_feature(17, follows_cue, has_cue),
    }
    return {
        template: np.broadcast_to(hashes, _COUNT_FEATURE_SHAPE).ravel()
        for template, hashes in features.items()
    }


def _flat_index(shape: tuple[int, ...], *indices: np.ndarray) -> np.ndarray:
    """Convert per-axis indices to flat indices into an array of the given shape."""
    flat_index = np.zeros(1, np.uint16)
    for index, size in zip(indices, shape):
        flat_index = flat_index * size + index
    return flat_index


def _last_token_grid(values: np.ndarray, width: int) -> np.ndarray:
    """Return a strided grid view of the value at each span's last token, for ``width`` start positions."""
    return np.ndarray(
        (MAX_ENTITY_TOKENS, width), values.dtype, values, strides=2 * values.strides
    )


def _hash_feature(template: int, *parts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of ``parts``, adding the smallest arrays first to keep intermediate arrays small."""
    combined = np.full(1, template, np.uint64) * MIX_FIRST * _POWERS[len(parts) - 1]
    for part, power in sorted(
        zip(reversed(parts), _POWERS), key=lambda term: term[0].size
    ):
        term = np.multiply(part, power, dtype=np.uint64, casting="unsafe", order="C")
        combined = np.add(
            term,
            combined,
            out=term if term.shape == np.broadcast(term, combined).shape else None,
        )
    combined >>= 64 - FEATURE_BITS
    return combined.view(np.int64)


def _tokens(
    text: str, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's start offset, end offset and vocabulary ID. Spaces at ``boundaries`` become empty tokens."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    in_word, is_non_space = (table.take(code_points) for table in _character_tables())
    continues_word = in_word[1:] & in_word[:-1]
    in_token = is_non_space.copy()
    in_token[boundaries] = True
    starts = np.flatnonzero(in_token & np.append(True, ~continues_word))
    ends = (
        np.flatnonzero(in_token & np.append(~continues_word, True))
        + is_non_space[starts]
    )
    token_bytes = binary_array(
        code_points[is_non_space],
        lengths_to_offsets(ends - starts) * code_points.itemsize,
    )
    return starts, ends, token_bytes.dictionary_encode().indices.to_numpy()


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    return build_character_mask(r"[\p{L}\p{M}\p{N}]"), build_character_mask(r"\S")


def _encode_token_features(token: str) -> bytes:
    """Pack a token's word, shape and class hashes, word and cue flags, marker bits, digit count and Luhn sums."""
    word = token.lower()
    if (
        token.isalpha()
        and len(token) < LONG_CODE_LENGTH
        and word not in _TOKEN_ROLES
        and word not in _CUE_WORDS
    ):
        shared_features = _plain_word_features(
            len(token), token.islower(), token.istitle()
        )
        return _HASH.pack(xxh3_64_intdigest(word.encode())) + shared_features
    return (
        _traits(token)
        if len(token) <= MAX_CACHED_TOKEN_LENGTH
        else _traits.__wrapped__(token)
    )


@cache
def _plain_word_features(length: int, is_lower: bool, is_title: bool) -> bytes:
    """Return the packed features shared by plain words of the same length and case: all except the word hash."""
    word = "x" * length
    return _traits(word if is_lower else word.title() if is_title else word.upper())[
        _HASH.size :
    ]


@lru_cache(maxsize=1 << 16)
def _traits(token: str) -> bytes:
    word = token.lower()
    digits = extract_digits(token)
    if token.isdigit():
        kind, length_bucket = "<number>", min(len(token), 20)
    elif (
        token.isupper()
        and len(token) >= LONG_CODE_LENGTH
        and len(digits) < len(token) // 2
    ):
        kind, length_bucket = "<code>", len(token).bit_length()
    elif token.isalpha():
        case = (
            "<lower>"
            if token.islower()
            else "<title case>" if token.istitle() else "<upper>"
        )
        kind, length_bucket = _TOKEN_ROLES.get(word, "") + case, len(token).bit_length()
    elif len(token) > 1:
        kind, length_bucket = (
            _classify_mixed_token(word, len(digits)),
            len(token).bit_length(),
        )
    else:
        kind, length_bucket = token, 0
    # Long codes are identified by their prefix.
    normalized = (
        token[:4]
        if len(token) >= LONG_CODE_LENGTH and not (token.isalpha() and token.islower())
        else word
    )
    role = _TOKEN_ROLES.get(word, token)
    marker_bits = 1 << 5 * _MARKER_TOKENS.index(role) if role in _MARKER_TOKENS else 0
    is_cue = bool(digits) or kind == "<code>" or word in _CUE_WORDS
    luhn = [0, 0]
    for parity in (0, 1) if digits else ():
        luhn[parity] = sum(LUHN_DOUBLED[digit] for digit in digits[parity::2]) + sum(
            digits[1 - parity :: 2]
        )
    hashes = [
        xxh3_64_intdigest(value.encode())
        for value in (normalized, f"{kind}{length_bucket}", kind)
    ]
    return _TRAITS.pack(
        *hashes, token.isalpha(), is_cue, marker_bits, len(digits), *luhn
    )


def _classify_mixed_token(word: str, digit_count: int) -> str:
    """Classify a token that is neither all letters nor all digits. A token with no digits is an accented word."""
    if not digit_count:
        return "<lower>"
    if digit_count >= len(word) - 2:
        return "<lettered number>"
    return "<code>" if word.strip("0123456789abcdef") else "<hexadecimal>"
