"""A linear-chain conditional random field (CRF) for tagging token spans (Lafferty et al., 2001).

Every token is decoded, and spans never cross a line break. The texts in a batch are concatenated into one sequence and
split into equal-length lanes, so each vectorized NumPy step advances all lanes regardless of text length. Each lane is
decoded from a speculative initial state, then corrected using the final state of the previous lane. Viterbi converges
quickly from any initial state, so the correction takes only a few steps and yields the exact best path (Maleki et al.,
"Parallelizing Dynamic Programming Through Rank Convergence", 2014).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from hazardloom.llm.word_shapes import (
    CONTEXT_SIZE,
    CUE_WORDS,
    LINE_BREAK,
    Tokens,
    cue_features,
    shape_features,
    tokenize,
)

# BIO encoding: label 0 is O (outside). For the span kind at index k, B is label 2k + 1 and I is label 2k + 2.
_OUTSIDE_LABEL = 0
_CONTEXT_OFFSETS = range(-CONTEXT_SIZE, CONTEXT_SIZE + 1)
_TOKENS_PER_LANE = 128
_TEXTS_PER_BATCH = 250
_FORBIDDEN_SCORE = -1e3
# Weights are quantized to multiples of this step so that float32 sums are exact and order-independent.
_QUANTIZATION_STEP = 2.0**-8


class Span(NamedTuple):
    """A labelled span covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class PackedSequences:
    """Sequences of consecutive rows, sorted longest first so that those active at any time step form a prefix."""

    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, indices: np.ndarray) -> PackedSequences:
        """Split ``indices`` into sequences of consecutive values, stored as positions within ``indices``."""
        starts = np.flatnonzero(np.diff(indices, prepend=-2) > 1)
        lengths = np.diff(starts, append=len(indices))
        order = np.argsort(-lengths, kind="stable")
        return cls(starts[order], lengths[order])

    @property
    def lasts(self) -> np.ndarray:
        return self.firsts + self.lengths - 1

    def later_steps(self) -> list[np.ndarray]:
        """Return the row indices for each time step after the first."""
        steps = np.arange(1, self.lengths.max(initial=0))
        return [
            self.firsts[:n] + step
            for step, n in zip(
                steps, np.searchsorted(-self.lengths, -steps), strict=True
            )
        ]


def _viterbi_step(
    prev_scores: np.ndarray, emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Advance each lane (one per column) by one step. Scores are normalized relative to the lane's best label."""
    next_scores = prev_scores[0] + transitions[0, :, None]
    buffer = np.empty_like(next_scores)
    for label_scores, transition_row in zip(
        prev_scores[1:], transitions[1:], strict=True
    ):
        np.maximum(
            next_scores,
            np.add(label_scores, transition_row[:, None], out=buffer),
            out=next_scores,
        )
    next_scores += emissions
    return next_scores - next_scores.max(axis=0)


def _scan_lanes(
    states: np.ndarray,
    initial_state: np.ndarray,
    step_fn: Callable[[np.ndarray, int, Any], np.ndarray],
) -> None:
    """Fill ``states[step, ..., lane]`` in place by recurrence, continuing each lane from the end of the previous one."""
    previous = np.repeat(initial_state[..., None], states.shape[-1], axis=-1)
    for step in range(len(states)):
        previous = states[step] = step_fn(previous, step, slice(None))
    lanes = np.arange(1, states.shape[-1])
    while len(lanes):
        previous = states[-1][..., lanes - 1]
        for step, stored in enumerate(states):
            recomputed = step_fn(previous, step, lanes)
            has_changed = (
                (recomputed != stored[..., lanes]).reshape(-1, len(lanes)).any(axis=0)
            )
            if not len(lanes := lanes[has_changed]):
                break
            previous = stored[..., lanes] = recomputed[..., has_changed]
        lanes = lanes[lanes + 1 < states.shape[-1]] + 1


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lane_tokens: int = _TOKENS_PER_LANE
) -> np.ndarray:
    """Return the best label sequence, assuming the outside label before and after it. ``scores`` has one row per token."""
    n_tokens, n_labels = scores.shape
    outside_scores = np.where(
        np.arange(n_labels) == _OUTSIDE_LABEL, 0, _FORBIDDEN_SCORE
    ).astype(scores.dtype)
    padded = np.concatenate(
        [scores, np.tile(outside_scores, (lane_tokens - n_tokens % lane_tokens, 1))]
    )
    emissions = np.ascontiguousarray(
        padded.reshape(-1, lane_tokens, n_labels).transpose(1, 2, 0)
    )
    trellis = np.empty_like(emissions)
    labels = np.empty((lane_tokens, emissions.shape[-1]), np.int64)
    _scan_lanes(
        trellis,
        outside_scores,
        lambda prev, step, lanes: _viterbi_step(
            prev, emissions[step][:, lanes], transitions
        ),
    )

    def backtrack(next_labels: np.ndarray, step: int, lanes: Any) -> np.ndarray:
        return (
            trellis[::-1, :, ::-1][step][:, lanes] + transitions[:, next_labels]
        ).argmax(axis=0)

    _scan_lanes(labels[::-1, ::-1], np.array(_OUTSIDE_LABEL), backtrack)
    return labels.T.ravel()[:n_tokens]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-row label marginals and expected transition counts, using the forward-backward algorithm."""

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=1, keepdims=True)

    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    steps = sequences.later_steps()
    alpha = normalize(exp_scores * exp_transitions[_OUTSIDE_LABEL])
    beta = np.tile(exp_transitions[:, _OUTSIDE_LABEL], (len(exp_scores), 1))
    for rows in steps:
        alpha[rows] = normalize(alpha[rows - 1] @ exp_transitions * exp_scores[rows])
    expected_counts = np.zeros_like(exp_transitions)
    for rows in reversed(steps):
        weighted_beta = exp_scores[rows] * beta[rows]
        prev_beta = weighted_beta @ exp_transitions.T
        beta[rows - 1] = normalize(prev_beta)
        expected_counts += exp_transitions * (
            (
                alpha[rows - 1]
                / (alpha[rows - 1] * prev_beta).sum(axis=1, keepdims=True)
            ).T
            @ weighted_beta
        )
    marginals = normalize(alpha * beta)
    expected_counts[_OUTSIDE_LABEL] += marginals[sequences.firsts].sum(axis=0)
    expected_counts[:, _OUTSIDE_LABEL] += marginals[sequences.lasts].sum(axis=0)
    return marginals, expected_counts


class _TokenFeatures:
    """Features computed once per token *type* (a pattern, or a cue word with its pattern), as there are few types.

    ``features[offset][type]`` holds the feature IDs that a token of that type contributes to the token ``offset``
    positions before it. ID 0 is reserved for features missing from ``feature_ids`` and has zero weight.
    """

    def __init__(
        self, tokens: Tokens, feature_ids: dict[str, int], may_add: bool
    ) -> None:
        def encode_features(names: list[list[str]]) -> np.ndarray:
            if may_add:
                return np.array(
                    [
                        [
                            feature_ids.setdefault(name, len(feature_ids) + 1)
                            for name in row
                        ]
                        for row in names
                    ]
                )
            return np.array(
                [[feature_ids.get(name, 0) for name in row] for row in names]
            )

        n_words = len(CUE_WORDS) + 1
        type_codes = tokens.pattern_ids * np.int64(n_words) + tokens.cues() + 1
        is_present = np.bincount(type_codes) > 0
        pattern_ids, word_ids = np.divmod(np.flatnonzero(is_present), n_words)
        self.types = (np.cumsum(is_present) - 1)[type_codes]
        self.features = {}
        self.is_break = np.array(
            [pattern == LINE_BREAK for pattern in tokens.patterns]
        )[tokens.pattern_ids]
        for offset in _CONTEXT_OFFSETS:
            pattern_pairs = zip(tokens.patterns, tokens.is_joined, strict=True)
            shape_ids = encode_features(
                [
                    shape_features(pattern, is_joined, offset)
                    for pattern, is_joined in pattern_pairs
                ]
            )
            cue_ids = encode_features(
                [cue_features(word, offset) for word in ("", *CUE_WORDS)]
            )
            self.features[offset] = np.hstack(
                [shape_ids[pattern_ids], cue_ids[word_ids]]
            )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores, one row per token. The batch's trailing line breaks wrap around to pad its start."""
        emissions = np.zeros((len(self.types), weights.shape[1]), weights.dtype)
        for offset, features in self.features.items():
            emissions += (
                weights[features].sum(axis=1).take(np.roll(self.types, -offset), axis=0)
            )
        emissions[self.is_break] = np.where(
            np.arange(weights.shape[1]) == _OUTSIDE_LABEL, 0, _FORBIDDEN_SCORE
        )
        return emissions

    def add_gradient(
        self, gradient: np.ndarray, rows: np.ndarray, errors: np.ndarray
    ) -> None:
        n_labels = errors.shape[1]
        for offset, features in self.features.items():
            flat_indices = (
                self.types[rows + offset, None] * n_labels + np.arange(n_labels)
            ).ravel()
            errors_by_type = np.bincount(
                flat_indices, errors.ravel(), len(features) * n_labels
            )
            np.add.at(gradient, features, errors_by_type.reshape(-1, 1, n_labels))


@dataclass(frozen=True)
class SpanTagger:
    kinds: tuple[str, ...]
    feature_numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted spans for each text, in order."""
        tokens = tokenize(texts)
        labels = viterbi(
            _TokenFeatures(tokens, self.feature_numbers, may_add=False).scores(
                self.weights
            ),
            self.transitions,
        )
        rows = np.flatnonzero(labels != _OUTSIDE_LABEL)
        labels = labels[rows]
        kind_ids = (labels - 1) // 2
        first_indices = np.flatnonzero(
            (labels % 2 == 1)
            | (np.diff(rows, prepend=-2) > 1)
            | (np.diff(kind_ids, prepend=-1) != 0)
        )
        last_indices = first_indices + np.diff(first_indices, append=len(rows)) - 1
        text_indices, char_offsets = tokens.locate(
            np.stack(
                [tokens.starts[rows[first_indices]], tokens.stops(rows[last_indices])]
            )
        )
        spans_by_text = [[] for _ in range(len(texts))]
        for text_index, kind_id, start, end in zip(
            text_indices[0],
            kind_ids[first_indices],
            *char_offsets.tolist(),
            strict=True,
        ):
            spans_by_text[text_index].append(Span(self.kinds[kind_id], start, end))
        return spans_by_text


def _spans_to_labels(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: tuple[str, ...]
) -> np.ndarray:
    """Convert spans to BIO labels. A token belongs to the span that contains its start offset."""
    labels = np.zeros(len(tokens.starts), np.int64)
    _, char_offsets = tokens.locate(tokens.starts)
    text_bounds = np.searchsorted(tokens.starts, tokens.text_offsets)
    for row, text_spans in enumerate(spans):
        for kind, start, end in text_spans:
            first, stop = text_bounds[row] + np.searchsorted(
                char_offsets[text_bounds[row] : text_bounds[row + 1]], [start, end]
            )
            labels[first:stop] = (
                2 * kinds.index(kind) + 1 + (np.arange(first, stop) > first)
            )
    return labels


class _TrainingBatch:
    """A mini-batch of labelled texts for one optimizer step. Each line is an independent sequence."""

    def __init__(
        self,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        kinds: tuple[str, ...],
        feature_ids: dict,
    ) -> None:
        tokens = tokenize(pa.array(texts, pa.large_string()))
        n_labels = 2 * len(kinds) + 1
        self._evidence = _TokenFeatures(tokens, feature_ids, may_add=True)
        self._labels = _spans_to_labels(tokens, spans, kinds)
        self._labels[self._evidence.is_break] = _OUTSIDE_LABEL
        # A span that continues past a line break restarts with a B label.
        self._labels[
            (self._labels % 2 == 0)
            & (self._labels != _OUTSIDE_LABEL)
            & np.roll(self._evidence.is_break, 1)
        ] -= 1
        self._rows = np.flatnonzero(~self._evidence.is_break)
        self._runs = PackedSequences.of(self._rows)
        self._seen = np.zeros((n_labels, n_labels))
        target_rows = np.union1d(self._rows, self._rows + 1)
        np.add.at(
            self._seen, (self._labels[target_rows - 1], self._labels[target_rows]), 1
        )

    def gradient(
        self, parameters: np.ndarray, transition_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood. The last rows of ``parameters`` hold the transitions."""
        rows = self._rows
        n_labels = len(transition_mask)
        gradient = np.zeros_like(parameters)
        scores = self._evidence.scores(parameters)[rows]
        errors, expected_counts = compute_marginals(
            scores, parameters[-n_labels:] + transition_mask, self._runs
        )
        errors[np.arange(len(rows)), self._labels[rows]] -= 1
        gradient[-n_labels:] = expected_counts - self._seen
        self._evidence.add_gradient(gradient, rows, errors)
        return gradient


def fit_tagger(
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    *,
    n_steps: int = 160,
    learning_rate: float = 0.25,
    l2: float = 0.05,
) -> SpanTagger:
    """Fit a tagger by maximizing the L2-regularized conditional log-likelihood with Adam, cycling through mini-batches."""
    kinds = tuple(sorted({span.kind for text_spans in spans for span in text_spans}))
    feature_ids = {}
    n_batches = math.ceil(len(texts) / _TEXTS_PER_BATCH)
    n_labels = 2 * len(kinds) + 1
    batches = [
        _TrainingBatch(texts[i::n_batches], spans[i::n_batches], kinds, feature_ids)
        for i in range(n_batches)
    ]

    # An I label may only follow a B or I label of the same kind.
    from_label, to_label = np.indices((n_labels, n_labels))
    transition_mask = np.where(
        (to_label % 2 == 0)
        & (to_label != _OUTSIDE_LABEL)
        & (from_label != to_label)
        & (from_label != to_label - 1),
        _FORBIDDEN_SCORE,
        0,
    )

    parameters, first_moment, second_moment = np.zeros(
        (3, len(feature_ids) + 1 + n_labels, n_labels)
    )
    n_steps = max(n_steps, n_batches)
    for step in range(1, n_steps + 1):
        gradient = (
            batches[step % n_batches].gradient(parameters, transition_mask)
            + l2 / n_batches * parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        step_size = learning_rate * (1 - (step - 1) / n_steps) / (1 - 0.9**step)
        parameters -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-2)
        )
    parameters[-n_labels:] += transition_mask
    quantized = (np.round(parameters / _QUANTIZATION_STEP) * _QUANTIZATION_STEP).astype(
        np.float32
    )
    return SpanTagger(kinds, feature_ids, quantized[:-n_labels], quantized[-n_labels:])
