"""Tests for the built-in reports on a stored corpus, including the checksums they derive from operator output."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from hazardloom.llm import queries, queries_sql, recipe
from hazardloom.llm.near_dedup import SimilaritySettings
from hazardloom.llm.pii import PATTERN_KINDS, find_pattern_spans
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_row_counts, read_parquet_rows, split_words
from tests.llm.test_dedup import (
    brute_force_links,
    brute_force_span_dedup,
    find_connected_components,
)
from tests.llm.test_tokens import load_reference_encoder


def load_document_texts(data_dir):
    return read_parquet_rows(data_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, queries_sql.EXACT_COPIES),
        (queries.url_verdicts, queries_sql.URL_RULE_MATCHES),
    ],
    ids=["copies", "rules"],
)
def test_report_matches_duckdb_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        for name in recipe.SCHEMAS:
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(
        query(spark, medium_dir).select(expected.column_names).toArrow(), expected
    )


def test_page_texts_match_article_element_blocks(spark, medium_dir):
    expected = Counter()
    for page_id, url, page in read_parquet_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        cleaned = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, cleaned))
        expected[page_id, url, text, len(text)] += 1
    assert collect_row_counts(queries.page_texts(spark, medium_dir), "*") == expected


def test_source_mix_preserves_total_word_count(spark, medium_dir):
    mix_pdf = queries.source_mix(spark, medium_dir).toPandas()
    sources = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first", "source_size": "first"}
    )
    assert sources.target.sum() == pytest.approx(
        sum(len(split_words(text)) for _, text in load_document_texts(medium_dir))
    )
    assert (
        sources["size"].equals(sources.source_size)
        and (sources.taken - sources.target).abs().max() <= 0.5
    )
    target_per_weight = (sources.target / np.resize([5, 2, 1], len(sources)))[
        sources.target < 3 * sources.source_size
    ]
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())


def test_quality_verdicts_match_labels(spark, medium_dir):
    labels_df = recipe.read_corpus_table(spark, medium_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, medium_dir).join(labels_df, "doc_id")
    assert verdicts_df.where("kept != (quality = 1 AND NOT base_failed)").count() <= 1


def test_personal_data_reports_pattern_matches_and_no_spans_in_plain_prose(
    spark, medium_dir
):
    texts = dict(load_document_texts(medium_dir))
    for row in queries.personal_data(spark, medium_dir).collect():
        matches = find_pattern_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in matches) for kind in PATTERN_KINDS
        )
        assert row.n_spans == row.spans.count(":") // 2
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and (
            re.search("[0-9A-Z]{2}|[0-9]", texts[row.doc_id]) or not row.spans
        )


def test_near_duplicates_match_brute_force(spark, small_dir):
    shingle_sets, links = brute_force_links(
        load_document_texts(small_dir), SimilaritySettings(4, 0.85)
    )
    expected = Counter(
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in find_connected_components(shingle_sets, links).items()
    )
    assert (
        links
        and collect_row_counts(queries.near_duplicates(spark, small_dir), "*")
        == expected
    )


def test_repeated_passages_match_brute_force(spark, small_dir):
    expected = Counter()
    for doc_id, n_bytes, boundaries, kept_bytes in brute_force_span_dedup(
        load_document_texts(small_dir), 400
    ):
        expected[
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(boundaries) // 2,
            hashlib.sha256(kept_bytes).hexdigest(),
        ] += 1
    report_df = queries.repeated_passages(spark, small_dir)
    assert (
        collect_row_counts(
            report_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )

    texts = dict(load_document_texts(small_dir))
    expected_detections = Counter()
    for doc_id, n_bytes, boundaries, kept_bytes in brute_force_span_dedup(
        texts.items(), 200
    ):
        spans = [
            texts[doc_id].encode()[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
        ]
        n_passages = sum(len(span.split()) > 50 for span in spans)
        expected_detections[
            doc_id, n_bytes - len(kept_bytes), n_passages, n_passages > 0
        ] += 1
    assert (
        collect_row_counts(
            report_df, "doc_id", "n_noticed", "n_passages", "has_repeated_passage"
        )
        == expected_detections
    )


def test_token_counts_and_checksums_match_reference_tokenizer(spark, small_dir):
    encode = load_reference_encoder(recipe.TOKENIZER_FILE)
    expected_counts = Counter()
    expected_chunks = Counter()
    for doc_id, text in load_document_texts(small_dir):
        token_ids = encode(text)
        expected_counts[
            doc_id, len(text.encode()), len(token_ids), len(token_ids) > 2048
        ] += 1
        for chunk_index, start in enumerate(range(0, len(token_ids) + 1, 4096)):
            chunk = np.array([*token_ids, 1][start : start + 4096], "<u4")
            expected_chunks[
                doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)
            ] += 1
    assert (
        collect_row_counts(queries.token_counts(spark, small_dir), "*")
        == expected_counts
    )
    assert (
        collect_row_counts(
            queries.packed_pieces(spark, small_dir).drop("sequence_id", "offset"), "*"
        )
        == expected_chunks
    )
