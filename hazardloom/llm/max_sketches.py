"""Hashed max-sketches of term impacts, and exact top-k search with upper-bound pruning.

Each term in a document hashes to a few sketch slots. Each slot stores the maximum impact hashed to it, rounded up and
quantised to one byte (Bruch et al., "An Approximate Algorithm for Maximum Inner Product Search over Streaming Sparse
Vectors", 2023). The minimum over a term's slots is never below its impact, so sketches give an upper bound on scores.
Documents are rescored exactly in descending order of bound until no remaining bound reaches the top-k threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazardloom.llm.batches import flatten_bytes, lengths_to_offsets, concat_ranges
from hazardloom.llm.hashing import hash_words

MAX_IMPACT = 1_000_000

_QUANTIZATION_STEP = -(-MAX_IMPACT // 255)
_N_HASHES = 2
# Scale sketch width with term count. Otherwise long documents would saturate their sketches and never be pruned.
_WIDTH_PER_TERM = 4
_HIT_DTYPE = np.dtype(
    [("query", np.int64), ("score", np.int64), ("lacks_id", bool), ("doc_id", np.int64)]
)


def _iter_sketch_indices(
    hashes: np.ndarray, widths: np.ndarray | int
) -> Iterator[np.ndarray]:
    """Yield the slot indices for each hash function. ``widths`` must be powers of two."""
    return (
        (hashes >> np.uint64(32 * i)).view(np.int64) & (widths - 1)
        for i in range(_N_HASHES)
    )


def build_sketches(
    hashes: np.ndarray, impacts: np.ndarray, n_terms: np.ndarray
) -> pa.Array:
    """Build one sketch per document from flattened term arrays. ``n_terms`` is each document's term count, at least 1."""
    widths = 1 << np.ceil(np.log2(_WIDTH_PER_TERM * n_terms)).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    quantized = (-(-impacts // _QUANTIZATION_STEP)).astype(np.uint8)
    maxima = np.zeros(offsets[-1], np.uint8)
    sketch_starts = offsets[:-1].repeat(n_terms)
    for slots in _iter_sketch_indices(hashes, widths.repeat(n_terms)):
        np.maximum.at(maxima, sketch_starts + slots, quantized)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(maxima)]
    return pa.Array.from_buffers(pa.large_binary(), len(widths), buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class QueryBlock:
    """A batch of weighted queries in CSR layout. ``terms`` indexes ``vocabulary``; query ``i`` starts at ``offsets[i]``."""

    numbers: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    vocabulary: pa.Array
    hashes: np.ndarray

    @classmethod
    def of(cls, queries: dict[int, dict[str, int]]) -> QueryBlock:
        """Build a block from term weights keyed by query number. Every query must have at least one term."""
        encoded = pa.array(
            [term for query in queries.values() for term in query], pa.string()
        ).dictionary_encode()
        weights = np.array(
            [weight for query in queries.values() for weight in query.values()],
            np.int64,
        )
        offsets, (hashes, _) = lengths_to_offsets(
            [len(query) for query in queries.values()]
        ), hash_words(encoded.dictionary)
        return cls(
            np.array(list(queries)),
            offsets,
            encoded.indices.to_numpy(),
            weights,
            encoded.dictionary,
            hashes,
        )

    def upper_bounds(self, sketches: pa.Array) -> np.ndarray:
        """Return a matrix of score upper bounds, with one row per query and one column per sketch."""
        maxima, offsets = flatten_bytes(sketches)
        widths = np.diff(offsets)
        bounds = np.empty((len(self.numbers), len(sketches)), np.int64)
        for width in np.unique(widths).tolist():
            same_width = np.flatnonzero(widths == width)
            matrix = np.lib.stride_tricks.sliding_window_view(maxima, width)[
                offsets[same_width]
            ]
            term_bounds = np.minimum.reduce(
                [
                    matrix.take(slots, axis=1)
                    for slots in _iter_sketch_indices(self.hashes, width)
                ]
            )
            weighted = term_bounds.take(self.terms, axis=1) * self.weights
            bounds[:, same_width] = np.add.reduceat(
                weighted, self.offsets[:-1], axis=1
            ).T
        return bounds * _QUANTIZATION_STEP


class _ExactScorer:
    """Computes exact scores for (query, document) pairs, loading each document's term impacts lazily."""

    def __init__(self, queries: QueryBlock, docs: pa.RecordBatch) -> None:
        self._queries = queries
        self._docs = docs.select(["terms", "impacts"])
        self._is_read = np.zeros(len(docs), bool)
        # The extra last column is a catch-all for terms outside the query vocabulary.
        self._impacts = np.zeros((len(docs), len(queries.vocabulary) + 1), np.int32)

    def __call__(self, query_idx: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        queries = self._queries
        docs_to_load = np.unique(doc_idx[~self._is_read[doc_idx]])
        terms, impacts = self._docs.take(docs_to_load).columns
        vocab_idx = (
            pc.index_in(terms.flatten(), queries.vocabulary).fill_null(-1).to_numpy()
        )
        self._impacts[
            docs_to_load.repeat(terms.value_lengths().to_numpy()), vocab_idx
        ] = impacts.flatten().to_numpy()
        self._is_read[docs_to_load] = True

        query_lengths = np.diff(queries.offsets)[query_idx]
        term_idx = concat_ranges(queries.offsets[query_idx], query_lengths)
        term_scores = (
            self._impacts[doc_idx.repeat(query_lengths), queries.terms[term_idx]]
            * queries.weights[term_idx]
        )
        return np.add.reduceat(term_scores, lengths_to_offsets(query_lengths)[:-1])


class TopKCollector:
    """Tracks the ``top`` highest-scoring documents for each query in a block. ``n_rescored`` counts exactly scored pairs."""

    def __init__(self, queries: QueryBlock, top: int) -> None:
        self._queries = queries
        self._top = top
        self._hits = np.empty(0, _HIT_DTYPE)
        self._thresholds = np.ones(len(queries.numbers), np.int64)
        self.n_rescored = 0

    def offer(self, docs: pa.RecordBatch) -> None:
        """Rescore candidates by descending bound in growing batches, including threshold ties since they may win on id."""
        bounds = self._queries.upper_bounds(docs["sketch"])
        scorer = _ExactScorer(self._queries, docs)
        is_null_id = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
        ids = docs["doc_id"].fill_null(0).to_numpy()
        query_idx, doc_idx = np.nonzero(bounds >= self._thresholds[:, None])
        doc_idx = doc_idx[np.lexsort((-bounds[query_idx, doc_idx], query_idx))]
        ranks = _places(query_idx)
        cutoff = self._top
        while len(query_idx):
            if (in_batch := ranks < cutoff).any():
                rows = query_idx[in_batch]
                cols = doc_idx[in_batch]
                self._admit(
                    np.rec.fromarrays(
                        [rows, scorer(rows, cols), is_null_id[cols], ids[cols]],
                        dtype=_HIT_DTYPE,
                    )
                )
            is_pending = ~in_batch & (
                bounds[query_idx, doc_idx] >= self._thresholds[query_idx]
            )
            query_idx = query_idx[is_pending]
            doc_idx = doc_idx[is_pending]
            ranks = ranks[is_pending]
            cutoff = 2 * cutoff

    def _admit(self, candidates: np.ndarray) -> None:
        self.n_rescored += len(candidates)
        hits = np.concatenate(
            [
                self._hits,
                candidates[
                    candidates["score"] >= self._thresholds[candidates["query"]]
                ],
            ]
        )
        hits = hits[
            np.lexsort(
                (hits["doc_id"], hits["lacks_id"], -hits["score"], hits["query"])
            )
        ]
        ranks = _places(hits["query"])
        self._hits, kth_hits = hits[ranks < self._top], hits[ranks == self._top - 1]
        self._thresholds[kth_hits["query"]] = kth_hits["score"]

    def result(self) -> pa.RecordBatch:
        """Return the collected hits as ``query_no, doc_id, score``."""
        query_idx, score, is_null_id, ids = (
            np.ascontiguousarray(self._hits[name]) for name in _HIT_DTYPE.names
        )
        doc_id = pa.array(ids, mask=is_null_id)
        return pa.record_batch(
            {
                "query_no": self._queries.numbers[query_idx],
                "doc_id": doc_id,
                "score": score,
            }
        )


def _places(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
