"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments: entities of bounded length, and single tokens outside any entity.
Its score is the sum of its segment scores and label transition scores. Label 0 is the outside label. Outside tokens
and transitions between them score 0, and every sequence starts and ends in the outside state.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

from almoner.llm.pii.segments import (
    FEATURE_BITS,
    MAX_ENTITY_TOKENS,
    Lattice,
    tally_features,
)

TOKENS_PER_BLOCK = 4096

_LOG_ZERO = -1e6
_PRUNING_THRESHOLD = 1e-4

# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SemiMarkovCrf:
    """A model with ``weights`` per hashed feature and entity kind, and ``transitions`` scores between labels."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, kinds: tuple[str, ...]) -> "SemiMarkovCrf":
        """Create a model with all parameters set to 0."""
        return cls(
            kinds,
            np.zeros((1 << FEATURE_BITS, len(kinds)), np.float32),
            np.zeros((len(kinds) + 1,) * 2),
        )

    def scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return each segment's score for each entity kind."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def decode(self, lattice: Lattice) -> list[tuple[int, int, int]]:
        """Return the first token, last token and label of each entity in the best labelling of all sequences.

        Viterbi decoding chooses boundaries and labels jointly. A path is a score and a linked list of entities,
        and the best path is kept for every label that can end at a token.
        """
        transitions = self.transitions.tolist()
        segments_by_end = {}
        for first, last, label, score in self._viable_segments(lattice):
            segments_by_end.setdefault(last, []).append((first, label, score))
        # Skip all other tokens: no entity covers them, so they cannot change a path that is back in the outside state.
        tokens = sorted(
            {
                i
                for last, segments in segments_by_end.items()
                for i in range(min(segments)[0] - 1, last + 2)
            }
        )

        def best_incoming_path(paths: dict[int, tuple], label: int) -> tuple:
            return max(
                (
                    (score + transitions[prev_label][label], path)
                    for prev_label, (score, path) in paths.items()
                ),
                key=_path_score,
            )

        best_paths, current_paths = {}, {0: (0.0, None)}
        for token in tokens:
            current_paths = best_paths[token] = {
                0: best_incoming_path(current_paths, 0)
            }
            for first, label, score in segments_by_end.get(token, ()):
                incoming_score, path = best_incoming_path(best_paths[first - 1], label)
                if (
                    label not in current_paths
                    or incoming_score + score > current_paths[label][0]
                ):
                    current_paths[label] = incoming_score + score, (
                        (first, token, label),
                        path,
                    )

        entities, path = [], current_paths[0][1]
        while path:
            entity, path = path
            entities.append(entity)
        return entities[::-1]

    def gradient(
        self, lattice: Lattice, entities: list[tuple[int, int, int]]
    ) -> tuple[np.ndarray, ...]:
        """Return the true labelling's log-likelihood gradient: ``weights`` row indices, row values and transitions."""
        first, last = lattice.segments()
        features = lattice.features(first, last)
        # One row per sequence, padded with tokens that can only take the outside label.
        shape = (
            lattice.stretch[-1],
            lattice.position.max(),
            MAX_ENTITY_TOKENS,
            len(self.transitions),
        )
        scores = np.full(shape, _LOG_ZERO)
        observed = np.zeros(shape)
        transition_grad = np.zeros_like(self.transitions)
        segment_index = (
            lattice.stretch[last],
            lattice.position[last] - 1,
            last - first,
            slice(1, None),
        )
        scores[segment_index], scores[:, :, 0, 0] = self.scores(features), 0

        label_by_end = {end: label for _, end, label in entities}
        starts = {start for start, _, _ in entities}
        for start, end, label in entities:
            observed[
                lattice.stretch[end], lattice.position[end] - 1, end - start, label
            ] = 1
            transition_grad[label_by_end.get(start - 1, 0), label] += 1
            transition_grad[label, 0] += end + 1 not in starts

        expected, expected_transitions = compute_marginals(scores, self.transitions)
        transition_grad -= expected_transitions
        transition_grad[0, 0] = 0
        errors = (observed - expected)[segment_index]
        significant = np.flatnonzero(np.abs(errors).max(axis=1) > _PRUNING_THRESHOLD)
        rows, inverse = np.unique(features[:, significant], return_inverse=True)
        weight_grads = [
            np.bincount(inverse.ravel(), np.tile(error, len(features)), len(rows))
            for error in errors[significant].T
        ]
        return rows, np.transpose(weight_grads), transition_grad

    def _viable_segments(
        self, lattice: Lattice
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield the labelled segments that could outscore outside labels for some choice of neighbouring labels.

        An upper bound using each feature's maximum weight across kinds prunes most segments without scoring them
        per kind. The features of each tally are summed before taking their maximum across kinds.
        """
        max_entry_gains = (self.transitions - self.transitions[:, :1]).max(axis=0)
        max_exit_gains = (self.transitions - self.transitions[:1]).max(axis=1)
        gains = (max_entry_gains + max_exit_gains)[1:]
        max_weights = reduce(np.maximum, self.weights.T)
        max_tally_scores = reduce(
            np.maximum,
            (self.scores(tally_features().values()) + gains.astype(np.float32)).T,
        )

        def score_block(start: int) -> Iterator[tuple[int, int, int, float]]:
            grids = lattice.feature_grids(
                start, min(start + TOKENS_PER_BLOCK, len(lattice.position))
            )
            upper_bounds = grids.ceilings(max_weights, max_tally_scores)
            end_offset, first = np.divmod(
                np.flatnonzero(upper_bounds > -_ROUNDING_TOLERANCE),
                upper_bounds.shape[1],
            )
            is_segment = (
                lattice.position.take(start + first + end_offset, mode="clip")
                > end_offset
            )
            first, last = first[is_segment], (first + end_offset)[is_segment]
            scores = self.scores(grids.picked(first, last))
            indices, kind = np.nonzero(scores + gains > 0)
            columns = (
                start + first[indices],
                start + last[indices],
                kind + 1,
                scores[indices, kind],
            )
            return zip(*(column.tolist() for column in columns))

        for start in range(0, len(lattice.position), TOKENS_PER_BLOCK):
            yield from score_block(start)


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute labelled segment probabilities and expected transition counts with the forward-backward algorithm.

    ``scores`` is indexed by sequence, last token, length minus one, and label.
    """
    num_sequences, num_tokens, max_length, num_labels = scores.shape
    alpha_start, alpha_end = np.zeros((2, num_sequences, num_tokens + 1, num_labels))
    alpha_start[:, 0] = transitions[0]

    def segment_starts(token: int) -> slice:
        return slice(token, token - max_length if token >= max_length else None, -1)

    for token in range(num_tokens):
        path_scores = (
            alpha_start[:, segment_starts(token)] + scores[:, token, : token + 1]
        )
        alpha_end[:, token + 1] = _logsumexp(path_scores)
        alpha_start[:, token + 1] = _logsumexp(
            alpha_end[:, token + 1, :, None] + transitions
        )

    segment_probs = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    start_probs = np.zeros_like(alpha_start)
    start_probs[:, num_tokens, 0] = 1
    for token in reversed(range(num_tokens)):
        prev_label_probs = np.exp(
            alpha_end[:, token + 1, :, None]
            + transitions
            - alpha_start[:, token + 1, None]
        )
        transition_probs = prev_label_probs * start_probs[:, token + 1, None]
        transition_counts += transition_probs.sum(axis=0)
        path_scores = (
            alpha_start[:, segment_starts(token)] + scores[:, token, : token + 1]
        )
        segment_probs[:, token, : token + 1] = (
            np.exp(path_scores - alpha_end[:, token + 1, None])
            * transition_probs.sum(axis=2)[:, None]
        )
        start_probs[:, segment_starts(token)] += segment_probs[:, token, : token + 1]
    transition_counts[0] += start_probs[:, 0].sum(axis=0)
    return segment_probs, transition_counts


def _logsumexp(values: np.ndarray) -> np.ndarray:
    max_values = values.max(axis=1)
    return max_values + np.log(np.exp(values - max_values[:, None]).sum(axis=1))


def _path_score(path: tuple) -> float:
    return path[0]
