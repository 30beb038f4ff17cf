"""Find all maximal-scoring segments of a sequence (Ruzzo and Tompa, 1999) and estimate their significance.

If the mean score is negative, the top segment score of a long random sequence follows a Gumbel distribution
(Karlin and Altschul, 1990). The sum of several high segment scores also has a known tail (Karlin and Altschul, 1993).
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segments(NamedTuple):
    """Ordered segments for a batch of sequences. ``starts`` and ``ends`` are batch-wide offsets, end exclusive."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray


def find_maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Find the top segment in each sequence of integer scores and, recursively, those to its left and right.

    Only positive-scoring segments are returned, and ties between nested segments go to the shortest. Runs as a single
    linear-time pass that visits only the positive scores.
    """
    cumsum = np.concatenate([[0], np.cumsum(scores, dtype=np.int64)])
    positive = np.flatnonzero(scores > 0)
    rows = np.searchsorted(offsets, positive, "right") - 1

    # Each candidate: (start, end, prefix sum before, prefix sum after, nearest earlier candidate that starts lower).
    candidates: list[tuple[int, int, int, int, int]] = []
    current_row, first_idx = -1, 0
    for row, position, low, high in np.column_stack(
        [rows, positive, cumsum[positive], cumsum[positive + 1]]
    ).tolist():
        if row != current_row:
            current_row, first_idx = row, len(candidates)
        start, prev_idx = position, len(candidates) - 1
        while prev_idx >= first_idx:
            prev_start, _, prev_low, prev_high, back_pointer = candidates[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del candidates[prev_idx:]
            prev_idx = back_pointer
        candidates.append((start, position + 1, low, high, prev_idx))

    starts, ends, lows, highs, _ = np.array(candidates, np.int64).reshape(-1, 5).T
    return Segments(
        np.searchsorted(offsets, starts, "right") - 1, starts, ends, highs - lows
    )


@dataclass(frozen=True)
class GumbelTail:
    """Null model: a sequence of length n has on average ``n * exp(log_rate - decay * x)`` segments scoring >= x."""

    decay: float
    log_rate: float

    @classmethod
    def fit(
        cls, maxima: np.ndarray, lengths: np.ndarray, prior_decay: float
    ) -> "GumbelTail":
        """Fit the tail by maximum likelihood from each background sequence's top score (0 if none is positive).

        The distribution holds only for high scores, so the lower half is censored at the median. One
        pseudo-observation consistent with ``prior_decay`` keeps the fit finite however small the sample is.
        """
        maxima = maxima[lengths > 0]
        lengths = lengths[lengths > 0]
        threshold = float(np.median(maxima)) if len(maxima) else 0.0
        excess = np.concatenate([np.maximum(maxima - threshold, 0), [0]])
        exposure = np.concatenate([lengths, [1]]).astype(float)
        n_events = np.count_nonzero(excess) + 1
        total_excess = excess.sum() + 1 / prior_decay

        def log_likelihood_gradient(decay: float) -> float:
            weights = exposure * np.exp(-decay * excess)
            return (
                n_events / decay
                - total_excess
                + n_events * (weights @ excess) / weights.sum()
            )

        low, high = prior_decay / 1000, prior_decay * 1000
        for _ in range(60):
            mid = math.sqrt(low * high)
            low, high = (mid, high) if log_likelihood_gradient(mid) > 0 else (low, mid)
        return cls(
            low,
            math.log(n_events / (exposure @ np.exp(-low * excess))) + low * threshold,
        )

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log E-value (expected number of chance segments) for each score and sequence length."""
        return self.decay * scores - self.log_rate - np.log(np.maximum(lengths, 1))


def joint_evidence(surprisal: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Return the negative log p-value of the summed ``surprisal`` of a sequence's top ``count`` segments."""
    # Above 30 the p-value effectively equals the E-value, and below -30 it is 1.
    clipped = np.clip(surprisal, -30, 30)
    single = -np.log(-np.expm1(-np.exp(-clipped))) + np.maximum(surprisal - 30, 0)
    log_factorials = np.concatenate(
        [[0], np.cumsum(np.log(np.arange(1, count.max(initial=1) + 1)))]
    )
    log_orderings = log_factorials[count] + log_factorials[count - 1]
    return np.where(
        count > 1,
        surprisal - (count - 1) * np.log(np.maximum(surprisal, 1)) + log_orderings,
        single,
    )
