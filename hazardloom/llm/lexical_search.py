"""Ranked lexical search: exact BM25 top-k retrieval, with candidates pruned by hashed max-sketches.

Documents are never shuffled. Queries are broadcast in bounded-size blocks, each task computes a local top-k, and only
those hits are shuffled. Scores are integers, so they don't depend on summation order.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, broadcast, col, expr, make_valid_utf8

from hazardloom.errors import require_columns
from hazardloom.functions.sql import aliased_exprs
from hazardloom.llm.batches import (
    BATCH_BYTES,
    slice_by_bytes,
    map_text_batches,
    lengths_to_offsets,
)
from hazardloom.llm.columns import text_or_empty
from hazardloom.llm.hashing import flatten_padded_bytes, hash_words
from hazardloom.llm.max_sketches import (
    MAX_IMPACT,
    QueryBlock,
    TopKCollector,
    build_sketches,
)
from hazardloom.llm.positional_index import tokenize_for_index
from hazardloom.llm.staging import is_small, broadcast_if_small, store
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import create_small_table
from hazardloom.plans.workers import ship_package

BLOCK_TERMS = 32_768

_ENTRIES = "doc_id long, terms array<string>, impacts array<int>, sketch binary"
_HITS = "query_no long, doc_id long, score long"
# Lookup table of the bytes that can appear in a term produced by ``tokenize_for_index``.
_IS_TERM = np.array(
    [
        byte > 127 or chr(byte) in string.digits + string.ascii_lowercase
        for byte in range(256)
    ]
)
# Number of (document, query term) pairs that a task processes at a time.
_TASK_CELLS = 1 << 22
# Maximum fan-in: if a query has hits from more tasks than this, they are merged in two stages.
_FAN_IN = 1024


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring: ``k1`` is in tenths, ``b`` in hundredths, and impacts are in millionths."""

    k1: int = 8
    b: int = 90

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100."
            )

    def norms(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Compute document length norms, using Python integers because the product can overflow 64 bits."""
        return np.array(
            [
                100 - self.b + self.b * length * n_docs // n_terms
                for length in doc_lengths.tolist()
            ],
            np.int64,
        )

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 1000 * MAX_IMPACT * counts // (1000 * counts + self.k1 * norms)


def _tokenize_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of all texts as a flat array, and the term count of each text."""
    data, offsets = flatten_padded_bytes(pc.ascii_lower(texts), b" ")
    is_term = _IS_TERM[data]
    boundaries = np.flatnonzero(np.diff(is_term, prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(stops - starts)),
        pa.py_buffer(data[is_term]),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers), np.diff(
        np.searchsorted(starts, offsets)
    )


def _build_index_entries(
    scoring: Bm25, n_docs: int, n_terms: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], BATCH_BYTES)
    ):
        terms, lengths = _tokenize_terms(docs["text"])
        if not len(terms):
            continue
        encoded = terms.dictionary_encode()
        doc_ids = docs["doc_id"].filter(lengths > 0)
        lengths = lengths[lengths > 0]
        vocabulary = encoded.dictionary.cast(pa.string())
        doc_term_keys = (
            np.arange(len(lengths)).repeat(lengths) << 32 | encoded.indices.to_numpy()
        )
        doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
        doc_idx = doc_term_keys >> 32
        term_idx = doc_term_keys & 0xFFFFFFFF
        impacts = scoring.impacts(
            counts, scoring.norms(lengths, n_docs, n_terms)[doc_idx]
        )
        n_distinct = np.bincount(doc_idx)
        to_list_array = partial(
            pa.ListArray.from_arrays, lengths_to_offsets(n_distinct).astype(np.int32)
        )
        sketches = build_sketches(
            hash_words(vocabulary)[0][term_idx], impacts, n_distinct
        )
        columns = [
            doc_ids,
            to_list_array(vocabulary.take(term_idx)),
            to_list_array(impacts.astype(np.int32)),
            sketches,
        ]
        yield pa.record_batch(columns, ["doc_id", "terms", "impacts", "sketch"])


def _search_entries(
    queries: Broadcast, top: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    collector = TopKCollector(queries.value, top)
    chunk_size = max(1, _TASK_CELLS // len(queries.value.terms))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            collector.offer(batch.slice(start, chunk_size))
    yield collector.result()


def _iter_query_blocks(queries: DataFrame, block_terms: int) -> Iterator[QueryBlock]:
    """Yield query blocks of at most ``block_terms`` terms. A query that exceeds the limit gets its own block."""
    block, block_size = {}, 0
    for query_no, weights in queries.toLocalIterator():
        if block and block_size + len(weights) > block_terms:
            yield QueryBlock.of(block)
            block, block_size = {}, 0
        block[query_no], block_size = weights, block_size + len(weights)
    if block:
        yield QueryBlock.of(block)


def _rank_top_hits(hits: DataFrame, top: int, partition_by: str) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, doc_id NULLS LAST)"
    return hits.withColumn("rank", expr(rank_expr)).where(f"rank <= {top}")


@dataclass(frozen=True)
class SketchIndex:
    """BM25 index whose ``entries`` hold each document's ``doc_id``, distinct ``terms``, ``impacts`` and ``sketch``."""

    entries: DataFrame
    n_docs: int

    @classmethod
    def build(cls, docs: DataFrame, scoring: Bm25 = Bm25()) -> SketchIndex:
        """Index every row with at least one term, in two passes with no shuffle. Terms match ``tokenize_for_index``.

        Texts are never truncated, and a null text has no terms. Duplicate rows and rows with a null id each count as
        a separate document. Other columns are ignored.
        """
        require_columns(docs, "doc_id", "text")
        texts = docs.select(
            col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
        )
        lengths = map_text_batches(
            texts, [], "text", lambda batch: _tokenize_terms(batch)[1:], "length long"
        )
        corpus_stats = store(
            lengths.selectExpr(
                "count_if(length > 0) AS n_docs", "sum(length) AS n_terms"
            )
        ).frame.first()
        entries = store(
            texts.mapInArrow(
                partial(_build_index_entries, scoring, *corpus_stats), _ENTRIES
            )
        )
        return cls(entries.frame, entries.n_rows)

    def save(self, path: str) -> None:
        self.entries.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SketchIndex:
        entries = spark.read.schema(_ENTRIES).parquet(path)
        return cls(entries, entries.count())

    def search(
        self, items: DataFrame, top: int = 10, *, block_terms: int = BLOCK_TERMS
    ) -> DataFrame:
        """Return ``item_id, rank, doc_id, score`` for the ``top`` documents with a positive score for each item.

        The score is the sum of impact times IDF weight over the distinct terms in the item's full ``text``. A term that
        occurs in ``df`` of ``N`` documents has weight ``1000 * ln((2 * N + 2) / (2 * df + 1))``, rounded down. Ties are
        broken by ascending id, nulls last. Duplicate items and items with a null id are each ranked separately. Items
        with a null text or no indexed terms return no rows, and neither does an empty index. Other columns are ignored.
        ``block_terms`` limits the broadcast size for each scan of the index and does not affect the results.
        """
        require_columns(items, "item_id", "text")
        if top < 1:
            raise ValueError("top must be at least 1.")
        spark = items.sparkSession
        terms = array_distinct(tokenize_for_index(make_valid_utf8(text_or_empty())))
        queries = store(
            items.select(
                "item_id",
                terms.alias("terms"),
                *aliased_exprs(query_no="monotonically_increasing_id()"),
            )
        )
        block_hits = [
            self._search_block(block, top)
            for block in _iter_query_blocks(self._weighted(queries.frame), block_terms)
        ]
        hits = reduce(
            DataFrame.union,
            block_hits,
            create_small_table(spark, [], f"{_HITS}, rank int"),
        )
        item_ids = queries.narrowed(queries.frame.drop("terms"))
        return hits.join(broadcast_if_small(item_ids), "query_no").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return a map of term to IDF weight for each query, omitting terms that cannot contribute to a score."""
        query_terms = queries.selectExpr("query_no", "explode(terms) AS term")
        query_vocab = store(query_terms.select("term").distinct())
        doc_terms = self.entries.selectExpr("explode(terms) AS term")
        if is_small(query_vocab):
            doc_terms = doc_terms.join(
                broadcast(query_vocab.frame), "term", "left_semi"
            )
        idf_expr = (
            f"floor(1000 * ln({2 * self.n_docs + 2}d / (2 * count + 1))) AS weight"
        )
        weights = store(
            doc_terms.groupBy("term")
            .count()
            .selectExpr("term", idf_expr)
            .where("weight > 0")
        )
        agg_exprs = aliased_exprs(
            weights="map_from_entries(collect_list(struct(term, weight)))"
        )
        return store(
            join_lookup(query_terms, weights, ["term"])
            .groupBy("query_no")
            .agg(*agg_exprs)
        ).frame

    def _search_block(self, queries: QueryBlock, top: int) -> DataFrame:
        spark = self.entries.sparkSession
        ship_package(spark)
        broadcast_queries = spark.sparkContext.broadcast(queries)
        try:
            local_hits = store(
                self.entries.mapInArrow(
                    partial(_search_entries, broadcast_queries, top), _HITS
                )
            )
        finally:
            broadcast_queries.destroy()
        hits = local_hits.frame
        n_salts = math.ceil(local_hits.n_rows / (len(queries.numbers) * top * _FAN_IN))
        if n_salts > 1:
            salted = hits.withColumn(
                "salt", expr(f"pmod(xxhash64(_metadata.file_name), {n_salts})")
            )
            hits = _rank_top_hits(salted, top, "query_no, salt").drop("salt")
        return _rank_top_hits(hits, top, "query_no")
