"""Test ranked search against brute-force BM25 scoring of every query-document pair. All texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hazardloom.llm import lexical_search
from hazardloom.llm.hashing import hash_words
from hazardloom.llm.lexical_search import Bm25, SketchIndex
from hazardloom.llm.max_sketches import (
    MAX_IMPACT,
    QueryBlock,
    TopKCollector,
    build_sketches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    prose,
    extract_terms,
    session_without_broadcast_joins,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_ranking(rows, items, top_k, scoring=Bm25()):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    n_terms = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)

    def bm25_score(query_terms, term_freqs):
        length_norm = (
            100 - scoring.b + scoring.b * term_freqs.total() * len(docs) // n_terms
        )
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        impacts = {
            term: 10**9
            * term_freqs[term]
            // (1000 * term_freqs[term] + scoring.k1 * length_norm)
            for term in query_terms & set(term_freqs)
        }
        return sum(idf[term] * impact for term, impact in impacts.items())

    for item_id, text in items:
        scored = [
            (-bm25_score(set(extract_terms(text)), term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in docs
        ]
        top_hits = sorted(entry for entry in scored if entry[0])[:top_k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_hits, 1)
        )


def make_edge_case_corpus():
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 5 + 7 * seed) for seed in range(60)),
        *[prose(3, 26)] * 35,
        prose(99, 30_000),
    ]
    rows = [
        *enumerate(reversed(texts)),
        (None, prose(3, 26)),
        (None, "alone"),
        (-5, "one"),
        (-5, "one"),
    ]
    query_texts = [
        *EDGE_CASE_TEXTS,
        prose(3, 26),
        prose(8, 5),
        prose(99, 2000),
        "ALONE alone",
        "unheard-of",
        "ba be bi",
    ]
    return rows, [*enumerate(query_texts), (None, "two"), (1, "one"), (1, "one")]


def test_rankings_match_brute_force(spark):
    rows, items = make_edge_case_corpus()
    results_df = SketchIndex.build(documents(spark, rows)).search(
        documents(spark, items, ITEM_SCHEMA)
    )
    assert collect_row_counts(results_df, "*") == Counter(
        brute_force_ranking(rows, items, 10)
    )


def test_reloaded_index_matches_brute_force_with_query_blocks_and_multi_stage_merge(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexical_search, "_FAN_IN", 1)
    (rows, items), session, scoring = (
        make_edge_case_corpus(),
        session_without_broadcast_joins(spark),
        Bm25(k1=12, b=75),
    )
    SketchIndex.build(documents(session, rows), scoring).save(str(tmp_path / "index"))
    reloaded = SketchIndex.load(session, str(tmp_path / "index"))
    results_df = reloaded.search(
        documents(session, items, ITEM_SCHEMA), 3, block_terms=40
    )
    assert collect_row_counts(results_df, "*") == Counter(
        brute_force_ranking(rows, items, 3, scoring)
    )


def test_sketches_give_upper_bounds_and_prune_most_rescoring():
    rng = random.Random(0)

    def random_sparse_vector(size, max_value):
        return {
            f"t{rng.randrange(20_000)}": rng.randint(1, max_value) for _ in range(size)
        }

    docs = [
        random_sparse_vector(rng.choice((1, 30, 300)), MAX_IMPACT) for _ in range(2000)
    ]
    queries = {query_id: random_sparse_vector(12, 9000) for query_id in range(20)}
    terms = pa.array(map(list, docs))
    impacts = pa.array([list(doc.values()) for doc in docs])
    sketches = build_sketches(
        hash_words(terms.flatten())[0],
        impacts.flatten().to_numpy(),
        terms.value_lengths().to_numpy(),
    )
    exact_scores = np.array(
        [
            [sum(w * doc.get(term, 0) for term, w in query.items()) for doc in docs]
            for query in queries.values()
        ]
    )
    assert (QueryBlock.of(queries).upper_bounds(sketches) >= exact_scores).all()

    collector = TopKCollector(QueryBlock.of(queries), 5)
    collector.offer(
        pa.record_batch(
            {
                "doc_id": np.arange(2000),
                "terms": terms,
                "impacts": impacts,
                "sketch": sketches,
            }
        )
    )
    assert (
        collector.result()["doc_id"].to_pylist()
        == np.argsort(-exact_scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert collector.n_rescored < exact_scores.size / 4


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_index_or_query_set_returns_no_rows(spark, rows, items):
    assert (
        SketchIndex.build(documents(spark, rows))
        .search(documents(spark, items, ITEM_SCHEMA))
        .count()
        == 0
    )
