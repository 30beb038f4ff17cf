"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes
(van Antwerpen and Neubeck, 2024). Of all tokens that are suffixes of a given prefix, exactly one is therefore
compatible with the last token of the preceding bytes. A table of these last tokens represents the encoding of every
prefix, so appending bytes only adds entries, and an edit does not invalidate earlier entries.
"""

import base64
import math
from array import array
from bisect import bisect_right
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

from almoner.llm.arrays import (
    binary_array,
    utf8_start_mask,
    build_character_mask,
    code_points,
    list_offsets,
    lengths_to_offsets,
    utf8_bytes,
)

# Pre-tokenization pattern, implemented by ``find_pretoken_starts``. Each match is a piece; tokens never span pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Each worker caches last-token tables for this many short pieces (about 80 MB) and extends them for longer pieces.
REMEMBERED_PIECES = 400_000
MAX_CACHED_PIECE_BYTES = 40
MAX_CACHED_PAIRS = 1 << 16

_LETTER, _NUMBER, _WHITE_SPACE = 1, 2, 3
_ID_BYTES = array("i").itemsize


class BytePairEncoder:
    """BPE tokenizer loaded from a rank file. Each line has a Base64 token and its rank, which is also its token ID."""

    def __init__(self, rank_file: bytes):
        lines = filter(None, map(bytes.split, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        self._tokens = [b""] * (max(self._ranks.values()) + 1)
        for token, rank in self._ranks.items():
            self._tokens[rank] = token
        self._sizes = list(map(len, self._tokens))
        self._token_array = pa.array(self._tokens, pa.large_binary())
        # Map every token suffix to its token ID, or to -1 if the suffix is not itself a token.
        self._endings = {
            token[start:]: -1 for token in self._ranks for start in range(len(token))
        } | self._ranks
        self._remembered: dict[bytes, bytes] = {}
        self._merge_history = cache(self._merge_history)
        self._compatible = lru_cache(MAX_CACHED_PAIRS)(self._compatible)

        data, offsets = utf8_bytes(self._token_array)
        is_char_start = utf8_start_mask(np.append(data, np.uint8(0)))
        self._characters_begun = np.diff(lengths_to_offsets(is_char_start)[offsets])
        self._begins_inside = ~is_char_start[offsets[:-1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts into token IDs and offsets. Each distinct piece is encoded only once."""
        data, offsets = utf8_bytes(texts)
        starts = np.flatnonzero(utf8_start_mask(data))[
            find_pretoken_starts(*code_points(texts))
        ]
        pieces = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        encoded = pa.array(
            list(map(self._packed_ids, pieces.dictionary.to_numpy(False))),
            pa.large_binary(),
        )
        packed, packed_offsets = utf8_bytes(encoded.take(pieces.indices))
        return (
            packed.view(np.int32),
            packed_offsets[np.searchsorted(starts, offsets)] // _ID_BYTES,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes. Nulls decode to empty bytes; unknown IDs raise ``IndexError``."""
        data, offsets = utf8_bytes(self._token_array.take(ids.flatten()))
        return binary_array(data, offsets[list_offsets(ids)]).cast(pa.binary())

    def character_spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets in code points. Partial characters are included in full."""
        char_start_counts = self._characters_begun[ids]
        ends = np.cumsum(char_start_counts)
        return ends - char_start_counts - self._begins_inside[ids], ends

    def edit(
        self, ids: np.ndarray, start: int, end: int, replacement: str
    ) -> np.ndarray:
        """Return the token IDs after replacing code points ``start:end``, re-encoding only the surrounding words."""
        starts, ends = self.character_spans(ids)
        indices_before = range(bisect_right(ends, start) - 1, 0, -1)
        indices_after = range(int(np.searchsorted(starts, end)), len(ids))
        window_start = next((i for i in indices_before if self._starts_word(ids[i])), 0)
        window_end = next(
            (i for i in indices_after if self._starts_word(ids[i])), len(ids)
        )
        text = b"".join(
            self._tokens[token_id] for token_id in ids[window_start:window_end]
        ).decode()
        char_offset = int(starts[window_start]) if window_start else 0
        window_ids, _ = self.encode(
            pa.array(
                [text[: start - char_offset] + replacement + text[end - char_offset :]]
            )
        )
        return np.concatenate([ids[:window_start], window_ids, ids[window_end:]])

    def last_tokens(self, piece: bytes, known: Sequence[int] = ()) -> array:
        """Return the last token ID of each non-empty prefix's encoding, resuming after the ``known`` entries."""
        table = array("i", known)
        suffixes = self._endings
        sizes = self._sizes
        is_compatible = self._compatible
        for end in range(len(table) + 1, len(piece) + 1):
            candidates, start = [], end - 1
            while (
                start >= 0 and (token_id := suffixes.get(piece[start:end])) is not None
            ):
                if token_id >= 0:
                    candidates.append(token_id)
                start -= 1
            # Exactly one candidate is valid, so the shortest needs no check if all the others fail.
            token_id = candidates.pop()
            while candidates:
                start = end - sizes[token_id]
                if (
                    is_compatible(table[start - 1], token_id)
                    if start
                    else self._merge_history(token_id)
                ):
                    break
                token_id = candidates.pop()
            table.append(token_id)
        return table

    def _packed_ids(self, piece: bytes) -> bytes:
        """Return a piece's token IDs as packed integers. Cache entries store them after the last-token table."""
        entry = self._remembered.get(piece) or self._new_entry(piece)
        return entry[_ID_BYTES * len(piece) :]

    def _new_entry(self, piece: bytes) -> bytes:
        piece_cache = self._remembered
        prefix_len = min(len(piece) - 1, MAX_CACHED_PIECE_BYTES)
        while prefix_len and piece[:prefix_len] not in piece_cache:
            prefix_len -= 1
        table = self.last_tokens(
            piece,
            (
                piece_cache[piece[:prefix_len]][: _ID_BYTES * prefix_len]
                if prefix_len
                else ()
            ),
        )
        ids, end = array("i"), len(piece)
        if piece in self._ranks:
            # Encode a piece that is in the vocabulary as a single token, even if no merge sequence produces it.
            ids, end = array("i", [self._ranks[piece]]), 0
        while end:
            ids.append(table[end - 1])
            end -= self._sizes[table[end - 1]]
        entry = (table + ids[::-1]).tobytes()
        if len(piece_cache) >= REMEMBERED_PIECES:
            # Evict the newest entries, since frequent pieces tend to be cached early.
            for _ in range(REMEMBERED_PIECES // 4):
                piece_cache.popitem()
        if len(piece) <= MAX_CACHED_PIECE_BYTES:
            piece_cache[piece] = entry
        return entry

    def _compatible(self, left_id: int, right_id: int) -> bool:
        """Check whether a token pair re-encodes to itself, i.e. no cross-boundary merge ever has the lowest rank."""
        left_steps = self._merge_history(left_id)
        right_steps = self._merge_history(right_id)
        left_index = right_index = 0
        while right_steps:
            (left_rank, _, tail), (right_rank, head, _) = (
                left_steps[left_index],
                right_steps[right_index],
            )
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                break
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_index += 1
            else:
                right_index += 1
        return False

    def _merge_history(self, token_id: int) -> list[tuple[float, bytes, bytes]]:
        """Return (next merge rank, first part, last part) for each merge step, or ``[]`` for an unreachable token."""
        parts = [bytes([byte]) for byte in self._tokens[token_id]]
        steps = []
        while True:
            merges = (
                (self._ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            rank, i = min(merges, default=(math.inf, 0))
            steps.append((rank, parts[0], parts[-1]))
            if rank == math.inf:
                return steps if len(parts) == 1 else []
            parts[i : i + 2] = [self._tokens[rank]]

    def _starts_word(self, token_id: int) -> bool:
        """Check whether a token always starts a piece: a space followed by a complete non-whitespace character."""
        text = self._tokens[token_id].decode(errors="ignore")
        return (
            self._tokens[token_id].startswith(b" ")
            and len(text) > 1
            and not text[1].isspace()
        )


@lru_cache(maxsize=2)
def encoder_for(rank_file: bytes) -> BytePairEncoder:
    """Return the per-process encoder for a rank file, so its caches are reused across tasks."""
    return BytePairEncoder(rank_file)


def find_pretoken_starts(codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start position of each ``SPLIT_PATTERN`` match in a batch of texts."""
    char_classes = _character_classes().take(codepoints)
    is_text_start = np.zeros(len(codepoints) + 1, bool)
    is_text_start[offsets] = True
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next piece.
    is_whitespace = char_classes == _WHITE_SPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    is_piece_start[:-2] |= is_last_whitespace
    is_piece_start[1:-1] &= ~(is_last_whitespace & (codepoints[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_piece_start[:-1] & (codepoints == ord("'")))
    for suffix in CONTRACTIONS if len(apostrophes) else ():
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_piece_start[:-1])


@cache
def _character_classes() -> np.ndarray:
    masks = [
        build_character_mask(r"\p{L}"),
        build_character_mask(r"\p{N}"),
        build_character_mask(r"\p{White_Space}"),
    ]
    return np.select(masks, np.array([_LETTER, _NUMBER, _WHITE_SPACE], np.uint8))
