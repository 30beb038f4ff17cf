"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, pairwise
from os.path import commonprefix

from tests.llm.corpus import words_of


def benchmark_hits(texts, items, window=10):
    """Return, for each text, the matched word positions and the sorted ids of the matching benchmark items."""
    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        results.append((hit_positions, sorted(item_ids)))
    return results


def remove_repeats(texts, length=100):
    """Deduplicate substrings in corpus order, returning each text's removed byte spans and remaining bytes."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        remaining = b"".join(
            data[run.start() : run.end()] for run in re.finditer(b"\0+", removal_mask)
        )
        results.append(
            ([run.span() for run in re.finditer(b"x+", removal_mask)], remaining)
        )
    return results


def longest_common_subsequence(left, right):
    """Return the LCS length using bit-parallel dynamic programming, with each table row packed into one integer."""
    symbol_masks = defaultdict(int)
    full_mask = (1 << len(left)) - 1
    for position, symbol in enumerate(left):
        symbol_masks[symbol] |= 1 << position
    row = full_mask
    for symbol in right:
        matches = row & symbol_masks[symbol]
        row = ((row + matches) | (row - matches)) & full_mask
    return len(left) - row.bit_count()


def near_duplicate_classes(rows):
    """Cluster (doc_id, text) rows by aligning every pair that shares enough shingles to be similar."""
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        ngrams = [
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        ]
        shingles[doc_id] = list(map(hash, ngrams if words else [text or ""]))
    counts, clusters = {
        doc_id: Counter(ngrams) for doc_id, ngrams in shingles.items()
    }, {key: key for key in shingles}
    for left, right in combinations(shingles, 2):
        sizes = len(shingles[left]), len(shingles[right])
        min_lcs = Fraction(4, 5) * sum(sizes) / 2
        if (
            clusters[left] == clusters[right]
            or min(sizes) < min_lcs
            or counts[left].keys().isdisjoint(counts[right])
        ):
            continue
        if longest_common_subsequence(shingles[left], shingles[right]) >= min_lcs:
            low, high = sorted((clusters[left], clusters[right]))
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def likeness(left, right, block=32):
    """Return the fraction of the longer text covered by the common prefix, suffix and matching blocks between them."""
    short, long = sorted((left, right), key=len)
    prefix = len(commonprefix([short, long]))
    suffix = len(commonprefix([short[prefix:][::-1], long[prefix:][::-1]]))
    starts = range(prefix, len(short) - suffix - block + 1, block)
    right_aligned = long[len(long) - len(short) :]
    matching_blocks = sum(
        short[i : i + block] in (long[i : i + block], right_aligned[i : i + block])
        for i in starts
    )
    return (prefix + suffix + block * matching_blocks) / len(long) if long else 1.0


def shuffled_position(index, size, seed):
    """Permute an index with eight Feistel rounds of SplitMix64, cycle-walking until the result is below ``size``."""

    def mix(value):
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            value = (value ^ value >> shift) * factor % 2**64
        return value ^ value >> 31

    radix = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, radix)
        for round_number in range(1, 9):
            left, right = (
                right,
                left
                ^ mix(right ^ mix((round_number * 0x9E3779B97F4A7C15 + seed) % 2**64))
                % radix,
            )
        if (index := left * radix + right) < size:
            return index


def archive_records(pages):
    """Yield (page_id, payload size in bytes, digest, record type, refers_to) for each (page_id, html)."""
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    for page_id, payload in payloads.items():
        canonical_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        record = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record


def pattern_spans(text):
    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def luhn_sum(match):
        return sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(get_digits(match)))
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(get_digits(match)) <= 19
            and luhn_sum(match) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(get_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def maximal_segments(scores, offset=0):
    """Return (start, end, score) segments by taking the shortest maximum-sum segment and recursing on both sides."""
    spans = combinations(range(len(scores) + 1), 2)
    total, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    before = maximal_segments(scores[:start], offset)
    after = maximal_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end, total), *after]


def importance_sample(
    rows, targets, lengths=(1,), buckets=10_000, percent=10, seed=2024, min_words=20
):
    """Return (doc_id, n_features, weight, score, rank) for each (doc_id, text)."""

    def hash_ngrams(text):
        words = words_of(text)
        ngrams = (
            " ".join(words[i : i + size])
            for size in lengths
            for i in range(len(words) - size + 1)
        )
        return [zlib.crc32(ngram.encode()) % buckets for ngram in ngrams]

    source = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    n_source = source.total() + buckets
    n_target = target.total() + buckets
    log_ratios = [
        1000 * math.log((target[i] + 1) * n_source / ((source[i] + 1) * n_target))
        for i in range(buckets)
    ]
    results = []
    for doc_id, text in rows:
        noise = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(math.floor(log_ratios[bucket]) for bucket in hash_ngrams(text))
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        results.append([doc_id, len(hash_ngrams(text)), weight, score, None])
    eligible = [
        result
        for result, (_, text) in zip(results, rows)
        if len(words_of(text)) >= min_words
    ]
    eligible.sort(key=lambda result: (-result[3], result[0] is None, result[0] or 0))
    for rank, result in enumerate(eligible[: percent * len(eligible) // 100], 1):
        result[4] = rank
    return results


def repair_conversation(turns):
    """Return the six counts, the audit string and the repaired (role, text) pairs for (turn, role, text) rows.

    Ties between equal-cost repairs are broken by comparing their full audit strings.
    """
    filled = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in turns
    ]
    rows = [
        row[1:]
        for row in sorted(
            filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
    ]
    defects, seen = [], set()
    for role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        is_complete = last in (["."], ["!"], ["?"])
        defects.append(
            "blank"
            if not last
            else (
                "duplicate"
                if (role, text) in seen
                else "" if is_complete else "truncated"
            )
        )
        seen.add((role, text))

    @cache
    def repair_from(i, last, inserted):
        """Return the lowest-cost (cost, audit, turns) for ``rows[i:]``, given the previous role's initial, ``last``."""
        candidates = (
            [(0, "", ())] if i == len(rows) and last in "^a" else [(math.inf, "", ())]
        )
        next_turns = [
            (2, "I", role, "") for role in ("user", "assistant") if inserted < 3
        ]
        if i < len(rows):
            cost, audit, rest = repair_from(i + 1, last, 0)
            candidates.append((cost + 3, f"D{audit}", rest))
            if defects[i] in ("", "truncated"):
                edits = [(0, "K", rows[i][0]), (2, "R", "user"), (2, "R", "assistant")]
                next_turns += [
                    (edit_cost + bool(defects[i]), edit, role, rows[i][1])
                    for edit_cost, edit, role in edits
                ]
        for edit_cost, edit, role, text in next_turns:
            if last + role[:1] in ("^s", "^u", "su", "ua", "au"):
                cost, audit, rest = (
                    repair_from(i, role[0], inserted + 1)
                    if edit == "I"
                    else repair_from(i + 1, role[0], 0)
                )
                candidates.append(
                    (cost + edit_cost, edit + audit, ((role, text), *rest))
                )
        return min(candidates)

    for i in reversed(range(len(rows))):
        repair_from(i, "^", 0)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        first[0][:1] + second[0][:1] not in ("su", "ua", "au")
        for first, second in pairwise(rows)
    )
    return (
        gaps,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        *repair_from(0, "^", 0),
    )


def conversation_summaries(rows):
    """Yield (conv_id, counts..., audit, digest) for each conversation in the (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    for conv_id, turns in conversations.items():
        *summary, repaired = repair_conversation(turns)
        yield conv_id, *summary, hashlib.sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest()
