"""Test source mixing against hand-computed targets and exact word budgets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest

from hazardloom.llm.mixing import assign_round_robin_weights, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    prose,
    split_words,
)

SCHEMA = "doc_id long, text string, source string, n_chars long"


def make_corpus(spark, doc_counts):
    """Create a corpus with the given number of ten-word documents per source."""
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    return documents(
        spark,
        [
            (i, prose(i, 10), source, len(prose(i, 10)))
            for i, source in enumerate(sources)
        ],
        SCHEMA,
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "é", "\uffff", "🙂", None]
    weights_df = assign_round_robin_weights(
        make_corpus(spark, dict.fromkeys(reversed(sources), 2)), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [5, 2, 1] * 3, strict=True))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs_df = make_corpus(spark, {"a": 1, "b": 10, "c": 70, None: 19, "unweighted": 1})
    mix = plan_mix(docs_df, {"a": 5, "b": 2, "c": 1, None: 2})
    # Of 1,010 words, "a" is capped at 30. "b" would then get 392 but is capped at 300, leaving 680 to split 1:2.
    targets = {"a": 30, "b": 300, "c": 680 / 3, None: 1360 / 3, "unweighted": 0}
    allocations = mix.amounts().collect()
    words_by_source = Counter()
    for row in allocations:
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 3 * row.size
        )
        assert (
            row.target // row.source_size
            <= row.taken / row.size
            <= row.target // row.source_size + 1
        )
        words_by_source[row.source] += row.taken
    assert words_by_source == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert sum(row.taken % 10 > 0 for row in allocations) == 2

    mixed_df = mix.documents()
    words_by_doc = Counter()
    for row in mixed_df.collect():
        assert (
            prose(row.doc_id, 10).startswith(row.text)
            and row.n_chars == len(row.text)
            and row.key == "extra"
        )
        words_by_doc[row.doc_id] += len(split_words(row.text))
    assert mixed_df.columns == docs_df.columns and words_by_doc == Counter(
        {row.doc_id: row.taken for row in allocations}
    )


def reference_targets(sizes, weights, max_epochs):
    targets = {}
    while remaining := sizes.keys() - targets.keys():
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        over_cap = [
            source
            for source in remaining
            if weights[source] * words_per_weight > max_epochs * sizes[source]
        ]
        targets |= {
            source: min(weights[source] * words_per_weight, max_epochs * sizes[source])
            for source in over_cap or remaining
        }
    return targets


def test_mix_matches_sort_and_truncate_reference(spark):
    rng = random.Random(2)
    weights = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    sources = rng.choices(list(weights), [2, 40, 150, 60, 20], k=400)
    docs_df = documents(
        spark,
        [
            (i, prose(i, rng.randrange(90)), source, 0)
            for i, source in enumerate(sources)
        ],
        SCHEMA,
    )
    shuffled = sorted(
        docs_df.selectExpr(
            "shiftrightunsigned(xxhash64(7, doc_id, text), 2)", "doc_id", "text"
        ).collect()
    )
    lengths = {doc_id: len(split_words(text)) for _, doc_id, text in shuffled}
    sizes = sum(
        (Counter({sources[doc_id]: length}) for doc_id, length in lengths.items()),
        Counter(),
    )

    expected = dict.fromkeys(lengths, 0)
    for source, target in reference_targets(sizes, weights, 3).items():
        budget = round(target)
        queue = cycle([doc_id for doc_id in lengths if sources[doc_id] == source])
        while budget > 0:
            doc_id = next(queue)
            expected[doc_id] += min(budget, lengths[doc_id])
            budget -= lengths[doc_id]
    assert (
        dict(
            plan_mix(docs_df, weights, seed=7)
            .amounts()
            .select("doc_id", "taken")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("total_words", "lengths"),
    [(34, {10: 3, 4: 1}), (120, {10: 12}), (95, {10: 9, 5: 1})],
)
def test_meets_word_budget_exactly_with_duplicate_rows(spark, total_words, lengths):
    docs_df = documents(spark, [(1, prose(1, 10), "a", 0)] * 9, SCHEMA)
    mixed_df = plan_mix(docs_df, {"a": 1}, total_words=total_words).documents()
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and Counter(len(split_words(row.text)) for row in mixed_df.collect()) == lengths
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = make_corpus(spark, {"a": 200})

    def collect_sample(df, seed):
        return collect_row_counts(
            plan_mix(df, {"a": 1}, total_words=995, seed=seed).amounts(),
            "doc_id",
            "taken",
        )

    # More partitions split the source into enough ranges that their totals need an extra aggregation level.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    assert (
        collect_sample(make_corpus(session, {"a": 200}).repartition(7), 0)
        == collect_sample(docs_df, 0)
        != collect_sample(docs_df, 1)
    )


def test_amounts_preserve_edge_case_and_duplicate_rows(spark):
    rows = [
        (i, text, "a", None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 50_000)])
    ] * 2 + [(None, None, "blank", 0)]
    amounts_df = plan_mix(
        documents(spark, rows, SCHEMA), {"a": 1, "blank": 9}
    ).amounts()
    assert collect_row_counts(amounts_df, "doc_id", "size", "taken") == Counter(
        (row[0], *[len(split_words(row[1]))] * 2) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus(spark, {})
    mix = plan_mix(docs_df, assign_round_robin_weights(docs_df, (5, 2, 1)))
    assert mix.amounts().count() == mix.documents().count() == 0
