"""Tests for token counts against the reference tokenizer libraries and for sequence packing round trips."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hazardloom.errors import DataValidationError
from hazardloom.llm.batches import slice_by_bytes
from hazardloom.llm.encoders import CachedWordEncoder, load_encoder
from hazardloom.llm.packing import OpenBins, assemble_sequences, pack_pieces
from hazardloom.llm.recipe import TOKENIZER_FILE
from hazardloom.llm.tokens import count_tokens, tokenize_into_pieces, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_row_counts, documents, prose

TOKENIZER_FILES = [TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"   \t\n\r\x0b\x0c\x1c\x85\u00a0\u2003.,.,'!<|>_09²½aZsSéÉßªµÿ×İΣς\u0301\u0338\u212a東🙂\x00",
    *(
        "'s",
        "'T",
        "'re",
        "The",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "</s>",
        "▁",
    ),
    *(" J\u030c", " T\u0308", "京。", "京，", "、", "7\u20e3"),
]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("batch_bytes", [16, 1 << 20])
@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_at_safe_boundaries_preserves_token_ids(name, batch_bytes):
    rng = random.Random(batch_bytes)
    encode = load_reference_encoder(name)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(60)))
        for _ in range(100 if batch_bytes == 16 else 3000)
    ]
    encoder = load_encoder.__wrapped__(
        Path(name).suffix, Path(tokenizer_file(name)).read_bytes()
    )
    counts, ids = encoder.encode(
        pa.array(texts), with_ids=True, batch_bytes=batch_bytes
    )
    assert encoder.boundary and [
        text_ids.tolist() for text_ids in np.split(ids, counts.cumsum()[:-1])
    ] == list(map(encode, texts))


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
@pytest.mark.parametrize("unit", ["東京，大阪。", "id,name,city,", "9f86d081884c7d65"])
def test_splits_long_text_without_spaces(name, unit):
    text = unit * 20_000
    encoder = load_encoder.__wrapped__(".json", Path(tokenizer_file(name)).read_bytes())
    assert max(map(len, encoder._cut(text.encode(), 1000))) < 1100
    assert encoder.encode(pa.array([text]), with_ids=True, batch_bytes=1000)[
        1
    ].tolist() == load_reference_encoder(name)(text)


def test_word_cache_eviction_preserves_token_ids():
    encoder = CachedWordEncoder(Path(tokenizer_file(TOKENIZER_FILE)).read_bytes())
    encode = load_reference_encoder(TOKENIZER_FILE)
    encoder._MEMO_WORDS = 50
    for text in (prose(seed % 2, 300) for seed in range(4)):
        assert encoder.encode(pa.array([text]), with_ids=True, batch_bytes=500)[
            1
        ].tolist() == encode(text)
    assert len(encoder._memo) <= 50


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * 968] * 3 + ["x" * 68] * 20)
    assert [batch.stop - batch.start for batch in slice_by_bytes(texts, 1000)] == [
        1,
        1,
        1,
        10,
        10,
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 20_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    encode = load_reference_encoder(name)
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_file(name), batch_bytes=10_000
    )
    assert collect_row_counts(counts_df, "*") == Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


def test_bin_packing_uses_best_fit_and_closes_fullest_bin_first():
    bins = OpenBins(capacity=10, max_open=2)
    placements = [bins.place(length) for length in (6, 8, 1, 10, 7, 1, 4)]
    # Opening bin 3 closes bin 1, which still has one free slot, so the next piece of length 1 goes to bin 3.
    assert placements == [(0, 0), (1, 0), (1, 8), (2, 0), (3, 0), (3, 7), (0, 6)]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(prose(seed, 1 + seed**2 % 47) for seed in range(150)),
    ]
    texts.append(prose(1, 20_000))
    pieces_df = tokenize_into_pieces(
        documents(spark, enumerate(texts)),
        tokenizer_file(TOKENIZER_FILE),
        max_length=64,
        end_id=1,
    )
    packed_df = pack_pieces(pieces_df, 64, open_bins=16, stream_pieces=200)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(list)
    encode = load_reference_encoder(TOKENIZER_FILE)
    for row in sorted(packed_df.collect()):
        assert row.start == len(ids_by_doc[row.doc_id]) == 64 * row.piece
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert ids_by_doc == {
        doc_id: [*encode(text or ""), 1] for doc_id, text in enumerate(texts)
    }
    sizes = list(map(len, sequences.values()))
    assert max(sizes) <= 64 and sum(sizes) == sum(
        map(len, ids_by_doc.values())
    ) > 0.95 * 64 * len(sizes)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.3, 1, 5000)
        .clip(1, 4096)
        .astype(int)
        .tolist()
    )
    rows = [(i // 2 or None, 0, length) for i, length in enumerate(lengths)]
    pieces_df = documents(
        spark, rows + rows[:50], "doc_id long, piece int, length long"
    )
    packed, packed_after_repartition = (
        collect_row_counts(pack_pieces(df, 4096), "sequence_id", "offset", "length")
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert packed == packed_after_repartition and len(packed) == 5050
    assert (
        len({sequence_id for sequence_id, *_ in packed})
        <= 1.005 * sum(lengths + lengths[:50]) / 4096
    )


def test_rejects_piece_longer_than_max_length(spark):
    with pytest.raises(DataValidationError):
        pack_pieces(
            documents(spark, [(1, 0, 11)], "doc_id long, piece int, length long"), 10
        )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    path = tokenizer_file(TOKENIZER_FILE)
    assert (
        count_tokens(docs_df, path).count()
        == pack_pieces(
            tokenize_into_pieces(docs_df, path, max_length=8, end_id=1), 8
        ).count()
        == 0
    )
