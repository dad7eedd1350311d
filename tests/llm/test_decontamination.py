"""Test phrase search and benchmark contamination against a sliding-window reference. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from hazardloom.llm.decontamination import drop_contaminated, find_contamination
from hazardloom.llm.positional_index import PositionalIndex
from hazardloom.plans.scratch import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    prose,
    extract_terms,
    session_without_broadcast_joins,
)

ITEM_SCHEMA = "item_id long, text string"


def find_phrase_spans(words, phrase, slop=0):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = iter(enumerate(words[start : start + len(phrase) + slop], start))
        positions = [
            next((pos for pos, word in remaining if word == term), None)
            for term in phrase
        ]
        if None not in positions:
            yield start, positions[-1] + 1


def brute_force_overlaps(rows, items, window):
    phrases = {
        (item_id, tuple(words[pos : pos + window]))
        for item_id, text in items
        for words in [extract_terms(text)]
        for pos in range(max(len(words) - window + 1, bool(words)))
    }
    for doc_id, text in rows:
        words = extract_terms(text)
        matches = [
            (item_id, span)
            for item_id, phrase in phrases
            for span in find_phrase_spans(words, phrase)
        ]
        hit_positions = frozenset(pos for _, span in matches for pos in range(*span))
        yield doc_id, len(words), len(hit_positions), hit_positions, frozenset(
            item_id for item_id, _ in matches
        )


def collect_overlaps(report_df):
    for row in report_df.collect():
        assert all(
            left.stop < right.start
            for left, right in zip(row.passages, row.passages[1:], strict=False)
        )
        assert len(set(row.item_ids)) == len(row.item_ids)
        yield *row[:3], frozenset(
            pos for span in row.passages for pos in range(*span)
        ), frozenset(row.item_ids)


@pytest.mark.parametrize("slop", [0, 2])
def test_finds_all_phrase_occurrences_with_small_vocabulary(spark, slop):
    rng = random.Random(slop)
    rows = [
        (i, " ".join(rng.choices("abcd", [8, 4, 2, 1], k=rng.randrange(40))))
        for i in range(40)
    ]
    phrases = list(enumerate(rng.choices("abcd", k=1 + i % 5) for i in range(30)))
    phrases += [(90, ["a", "absent"]), (91, ["a"] * 4)]
    phrases_df = create_small_table(
        spark, [*phrases, (92, []), (93, None)], "phrase_id int, words array<string>"
    )
    expected = Counter(
        (phrase_id, doc_id, *span)
        for phrase_id, phrase in phrases
        for doc_id, text in rows
        for span in find_phrase_spans(text.split(), phrase, slop)
    )
    assert (
        collect_row_counts(
            PositionalIndex.build(documents(spark, rows))
            .find(phrases_df, slop)
            .drop("doc_no"),
            "*",
        )
        == expected
    )


@pytest.mark.parametrize("may_broadcast", [True, False], ids=["broadcast", "shuffled"])
def test_overlaps_match_brute_force_on_edge_cases(spark, may_broadcast):
    question, answer = prose(1, 30), prose(2, 14)
    words = question.split()
    texts = [
        *EDGE_CASE_TEXTS,
        question.upper().replace(" ", " -- "),
        *(" ".join(words[3 : 3 + length]) for length in (9, 10, 11)),
        " ".join([*words[:12], "broken", *words[12:], answer]),
        f"{prose(3, 20_000)} {answer}",
        *[f"{prose(4, 5)} {answer}"] * 12,
    ]
    rows = [
        *enumerate(texts),
        (None, answer),
        (None, "clean"),
        (7, answer),
        (7, answer),
    ]
    items = [(10, question), (9, answer), (9, "ONE two"), (None, answer)]
    items += [(3, None), (4, "?!"), (5, "東京 🙂"), (10, question)]
    session = spark if may_broadcast else session_without_broadcast_joins(spark)
    report_df = find_contamination(
        documents(session, rows), documents(session, items, ITEM_SCHEMA)
    )
    assert Counter(collect_overlaps(report_df)) == Counter(
        brute_force_overlaps(rows, items, 10)
    )


def test_saved_index_matches_phrases_within_slop(spark, tmp_path):
    rows = [
        (1, "so the quick brown (lazy) fox jumps"),
        (2, "the quick a b brown fox"),
        (3, "fox brown quick the"),
    ]
    PositionalIndex.build(documents(spark, rows)).postings.write.parquet(
        str(tmp_path / "index")
    )
    index = PositionalIndex(spark.read.parquet(str(tmp_path / "index")))
    items = [(1, "The quick brown fox")]
    report_df = find_contamination(index, documents(spark, items, ITEM_SCHEMA), slop=1)
    assert dict(report_df.select("doc_id", "n_hit").collect()) == {1: 5, 2: 0, 3: 0}


def test_drop_contaminated_preserves_clean_rows_and_columns_without_python_udfs(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, "a c"), (2, "a c"), (None, "B C"), (3, None)]
    )
    clean_df = drop_contaminated(docs_df, documents(spark, [(1, "b c")], ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns and collect_row_counts(
        clean_df, "doc_id"
    ) == {(2,): 2, (3,): 1}
    assert not re.search(
        "Python|Arrow", clean_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], [])],
    ids=["no documents", "no items"],
)
def test_empty_input_reports_no_contamination(spark, rows, items):
    report_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    assert list(collect_overlaps(report_df)) == list(
        brute_force_overlaps(rows, items, 10)
    )
