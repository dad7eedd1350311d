"""Helpers for running NumPy code over Arrow batches of text, bounding memory by byte size rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazardloom.errors import require_columns
from hazardloom.llm.columns import text_or_empty
from hazardloom.plans.workers import ship_package

BATCH_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 32


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` each. A slice exceeds the target by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and each text's start offset plus the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Spark doesn't validate UTF-8, so invalid sequences are replaced with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def map_text_batches(
    df: DataFrame,
    keep_cols: list[str],
    text_col: str,
    func: Callable[[pa.Array], Iterable],
    result_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch of texts and return ``keep_cols`` followed by the columns in ``result_ddl``.

    Null texts are passed to ``func`` as empty strings. Does not trigger a shuffle.
    """
    require_columns(df, *keep_cols, text_col)
    ship_package(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    output_cols = [*keep_cols, *result_schema.names]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[text_col], batch_bytes):
                *passthrough, texts = batch[row_slice].columns
                results = [
                    pa.array(values, dtype)
                    for values, dtype in zip(func(texts), arrow_types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*passthrough, *results], output_cols)

    input_df = df.select(*keep_cols, text_or_empty(text_col).alias(text_col))
    return input_df.mapInArrow(
        process_batches,
        StructType([*input_df.schema.fields[:-1], *result_schema.fields]),
    )
