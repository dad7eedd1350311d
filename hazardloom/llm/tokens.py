"""Compute token counts and token ids for documents with a pretrained tokenizer."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hazardloom.errors import DataValidationError
from hazardloom.llm.batches import map_text_batches, lengths_to_offsets, concat_ranges
from hazardloom.llm.encoders import BATCH_BYTES, TOKEN_ID_DTYPE, Encoder, load_encoder
from hazardloom.sources import storage

MAX_TOKENIZER_BYTES = 256 << 20


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return storage.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _distribute_tokenizer(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that loads it in a task. Only the driver needs to read the file."""
    suffix = PurePosixPath(path).suffix
    if suffix not in (".json", ".model"):
        raise DataValidationError(
            f"A tokenizer must be a .json or a .model file, not {path}"
        )
    content = storage.read_bytes(
        spark, f"file://{os.path.abspath(path)}" if os.path.isfile(path) else path
    )
    if len(content) > MAX_TOKENIZER_BYTES:
        raise DataValidationError(f"{path} is too large to be a tokenizer.")
    broadcast_content = spark.sparkContext.broadcast(content)
    return lambda: load_encoder(suffix, broadcast_content.value)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``, including duplicate rows.

    ``tokenizer_path`` points to a tokenizers ``.json`` or a SentencePiece ``.model`` file. Counts cover the whole text
    without added special tokens; a null or empty text has zero tokens. Other columns are ignored. Texts are encoded in
    batches of ``batch_bytes``, longer ones in segments, and only the counts are returned from the Python worker. Texts
    may have any length, but an unbroken run of letters can't be split safely and needs about 100 bytes of memory per
    input byte. Empty input gives empty output.
    """
    get_encoder = _distribute_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> tuple:
        n_tokens, _ = get_encoder().encode(
            texts, with_ids=False, batch_bytes=batch_bytes
        )
        return pc.binary_length(texts).cast(pa.int64()), n_tokens

    return map_text_batches(
        docs,
        ["doc_id"],
        "text",
        count_batch,
        "n_bytes long, n_tokens long",
        batch_bytes,
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    max_length: int,
    end_id: int,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_length`` ids; the last may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, the ``start`` offset within the document, ``length``, and
    ``ids`` as little-endian uint32 values. A null or empty text yields one piece containing only ``end_id``. Duplicate
    rows each get their own pieces, and other columns are ignored. Long texts and empty input are handled as in
    ``count_tokens``.
    """
    get_encoder = _distribute_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batch(texts: pa.Array) -> tuple:
        counts, ids = get_encoder().encode(
            texts, with_ids=True, batch_bytes=batch_bytes
        )
        ids_with_eos = np.insert(ids, np.cumsum(counts), end_id)
        n_pieces = counts // max_length + 1
        starts = np.repeat(
            lengths_to_offsets(counts + 1)[:-1], n_pieces
        ) + max_length * concat_ranges(0 * n_pieces, n_pieces)
        byte_offsets = np.append(starts, len(ids_with_eos)) * TOKEN_ID_DTYPE.itemsize
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(starts),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)],
        )
        return (
            pa.ListArray.from_arrays(
                pa.array(lengths_to_offsets(n_pieces), pa.int32()),
                pieces.cast(pa.binary()),
            ),
        )

    encoded = map_text_batches(
        docs, ["doc_id"], "text", tokenize_batch, "pieces array<binary>", batch_bytes
    )
    return encoded.selectExpr(
        "doc_id", "posexplode(pieces) AS (piece, ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length}L AS start",
        f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )
