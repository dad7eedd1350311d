"""Tests for the corpus pipeline, stage by stage and end to end."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from hazardloom.llm.recipe import SCHEMAS, TOKENIZER_FILE
from hazardloom.plans.scratch import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    prose,
    session_without_broadcast_joins,
)
from tests.llm.test_tokens import load_reference_encoder

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {doc_id: prose(doc_id, 200) for doc_id in range(40)}
    texts |= {
        40: texts[0],
        41: f"{texts[1]} more",
        42: "too short",
        43: "spam " * 200,
        44: prose(44, 200).replace(" ", "$$$ "),
    }
    rows = [
        (doc_id, text, "en", "rare" if doc_id in (2, 3) else "common", len(text))
        for doc_id, text in texts.items()
    ]
    create_small_table(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_table(
        spark, [(doc_id, 1, 0) for doc_id in range(10, 30)], SCHEMAS["labels"]
    ).write.parquet(f"{tmp_path}/labels.parquet")

    chunks = corpus_pipeline.run(
        session_without_broadcast_joins(spark), str(tmp_path)
    ).collect()
    copy_counts = Counter(chunk.doc_id for chunk in chunks)
    # 40 documents reach source mixing. The rare source is upsampled 3x, so the common one contributes 34 of its 38.
    assert copy_counts.keys() <= set(range(1, 41)) and len(copy_counts) == 36
    assert {doc_id: n for doc_id, n in copy_counts.items() if n > 1} == {2: 3, 3: 3}
    assert all(
        len(chunk.ids) == 4 * chunk.length <= 4 * (4096 - chunk.offset)
        for chunk in chunks
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 2),
        ("exact_dedup", 8),
        ("near_dedup", 9),
        ("source_mix", 12),
        ("packing", 18),
    ],
)
def test_stage_handles_nulls_duplicates_extra_columns_and_empty_input(
    spark, small_dir, name, n_rows
):
    rows = [
        (doc_id or None, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 300)])
    ] * 2
    docs_df = documents(spark, rows, SCHEMAS["documents"])
    result_df = STAGES[name](spark, docs_df, small_dir)
    assert result_df.count() == n_rows and (
        name == "packing" or result_df.dtypes == docs_df.dtypes
    )
    assert STAGES[name](spark, docs_df.limit(0), small_dir).count() == 0


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", {1, 2}),
        ("exact_dedup", {1, 2}),
        ("near_dedup", {1}),
        ("source_mix", {1, 2}),
    ],
)
def test_stage_does_not_truncate_long_texts(spark, small_dir, name, ids):
    texts = {doc_id: f"{prose(1, 60_000)} end{doc_id}" for doc_id in (1, 2)}
    docs_df = documents(
        spark,
        [(doc_id, text, "en", "a", len(text)) for doc_id, text in texts.items()],
        SCHEMAS["documents"],
    )
    assert collect_row_counts(
        STAGES[name](spark, docs_df, small_dir), "doc_id", "text"
    ) == Counter((doc_id, texts[doc_id]) for doc_id in ids)


def test_packing_preserves_all_tokens_of_long_text(spark, small_dir):
    text = prose(1, 60_000)
    chunks = sorted(
        STAGES["packing"](spark, documents(spark, [(1, text)]), small_dir).collect()
    )
    assert np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist() == [
        *load_reference_encoder(TOKENIZER_FILE)(text),
        1,
    ]
