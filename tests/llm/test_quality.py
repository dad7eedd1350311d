"""Test quality metrics against a pure Python reference, and the quality score against held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import chain

import pytest

from hazardloom.llm.quality import (
    NgramRatios,
    QualityRules,
    drop_low_quality,
    fit_ngram_ratios,
    evaluate_quality,
)
from hazardloom.llm.recipe import read_corpus_table
from hazardloom.plans.scratch import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    prose,
    read_parquet_rows,
    session_without_broadcast_joins,
    split_words,
)

COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_RATIOS = NgramRatios((0,))


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark, small_dir):
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c",
        half_repeated,
        prose(3, 49),
        prose(3, 50),
        prose(4, 60_000),
    ]
    rows = [
        *enumerate(texts, 1000),
        (None, "no id"),
        (None, "no id"),
        *read_parquet_rows(small_dir, "documents", "doc_id", "text"),
    ]
    actual = collect_row_counts(
        evaluate_quality(documents(spark, rows), NEUTRAL_RATIOS), *COLUMNS
    )
    assert actual == Counter((doc_id, *measures(text)) for doc_id, text in rows)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs_df = documents(spark, [(1, "Good text"), (2, "good !!")])
    model = fit_ngram_ratios(docs_df, docs_df.where("doc_id = 1"), smoothing=1)
    scores = dict(evaluate_quality(docs_df, model).select("doc_id", "score").collect())
    # Half of all n-gram occurrences are trusted. The same holds for "good", so its log ratio is 0.
    # The other two n-grams of each text are either always or never trusted.
    assert scores == pytest.approx(
        {1: 2 * math.log(2 / 1.5) / 3, 2: 2 * math.log(1 / 1.5) / 3}, abs=1e-6
    )


def test_drops_junk_and_keeps_prose_on_held_out_data(spark, medium_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_ngram_ratios(docs_df, labels_df.where("quality = 1 AND doc_id % 2 = 0"))
    evaluated_df = (
        evaluate_quality(docs_df, model)
        .where("NOT base_failed AND doc_id % 2 = 1")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = collect_row_counts(evaluated_df, "quality", "kept")
    assert confusion_matrix[1, False] == 0 and confusion_matrix[1, True] > 100
    assert confusion_matrix[0, False] > 5 and confusion_matrix[0, True] <= 1


@pytest.mark.parametrize("padding", ["", " "], ids=["exact", "with trailing spaces"])
def test_keeps_good_text_with_many_untrusted_duplicates(spark, padding):
    docs_df = documents(
        spark,
        [
            (doc_id, prose(min(doc_id, 200), 80) + padding * doc_id)
            for doc_id in range(300)
        ],
    )
    assert (
        drop_low_quality(
            docs_df, fit_ngram_ratios(docs_df, docs_df.where("doc_id < 100"))
        ).count()
        == 300
    )


def test_scores_and_verdicts_match_reference_on_deduplicated_texts(spark):
    junk_texts = [prose(seed, 70).replace(" ", " $$$ ") for seed in range(50, 55)]
    rows = [
        *enumerate(
            [
                *(prose(seed % 30, 70) for seed in range(40)),
                *junk_texts,
                *EDGE_CASE_TEXTS,
                prose(31, 70).upper(),
            ]
        )
    ]
    rows += [
        (None, prose(31, 70)),
        (None, prose(32, 70)),
        (3, prose(33, 70)),
        (900, junk_texts[0]),
    ]
    rows += [(901, prose(34, 70))] * 2
    tokens_by_text = {
        text: tuple(re.findall(r"[^\W_]+|(?:[^\w \t-\r]|_)+", (text or "").lower()))
        for _, text in rows
    }
    ngrams = {
        tokens: [*zip(tokens, strict=True), *zip(tokens, tokens[1:], strict=False)]
        for tokens in tokens_by_text.values()
    }
    ngrams_df = create_small_table(
        spark,
        [(ngram,) for ngram in set(chain(*ngrams.values()))],
        "gram array<string>",
    )
    bucket_by_ngram = {
        tuple(ngram): bucket
        for ngram, bucket in ngrams_df.selectExpr(
            "gram", "pmod(hash(gram), 500)"
        ).collect()
    }
    raw_counts, trusted_counts = (
        Counter(
            bucket_by_ngram[ngram] for tokens in sequences for ngram in ngrams[tokens]
        )
        for sequences in (
            ngrams,
            {tokens_by_text[text] for doc_id, text in rows if doc_id in range(3, 36)},
        )
    )
    log_ratios = {
        bucket: math.log(
            (trusted_counts[bucket] + 10)
            / (raw_counts[bucket] * trusted_counts.total() / raw_counts.total() + 10)
        )
        for bucket in raw_counts
    }
    scores = {
        text: sum(log_ratios[bucket_by_ngram[ngram]] for ngram in ngrams[tokens])
        / max(len(ngrams[tokens]), 1)
        for text, tokens in tokens_by_text.items()
    }

    docs_df = documents(session_without_broadcast_joins(spark), rows)
    model = fit_ngram_ratios(
        docs_df, docs_df.where("doc_id BETWEEN 3 AND 35"), n_buckets=500
    )
    results = (
        evaluate_quality(documents(spark, enumerate(scores)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in results] == pytest.approx(
        list(scores.values()), abs=1e-6
    )
    assert [row.kept for row in results] == [
        score >= -0.25 and not measures(text)[-1] for text, score in scores.items()
    ]
    assert max(map(scores.get, junk_texts)) < -0.25


def test_only_rules_reject_without_trusted_texts_and_min_score_is_inclusive(spark):
    docs_df = documents(
        spark, [(1, prose(1, 80)), (1, prose(1, 80)), (2, None), (None, prose(2, 80))]
    )
    filtered_df = drop_low_quality(
        docs_df, fit_ngram_ratios(docs_df, docs_df.limit(0)), QualityRules(min_score=0)
    )
    assert filtered_df.columns == docs_df.columns and collect_row_counts(
        filtered_df, "doc_id", "kept"
    ) == {(1, "extra"): 2, (None, "extra"): 1}


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert evaluate_quality(docs_df, fit_ngram_ratios(docs_df, docs_df)).count() == 0


def test_filter_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    filtered_df = drop_low_quality(
        read_corpus_table(spark, small_dir, "documents"), NEUTRAL_RATIOS
    )
    assert not re.search(
        "Exchange|Python|Arrow",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )
