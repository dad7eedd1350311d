"""Exact substring deduplication with sparse suffix arrays: remove every passage that occurs more than once.

A full suffix array would be many times the size of the corpus. Instead, only anchors (about one position in 128) are
sorted, and only those with a duplicate core; their text pieces are shuffled by core. Each task builds two suffix
arrays, one over the text after its anchors and one over the reversed text before them. A window is a duplicate if and
only if another anchor matches its own far enough in both directions. Hashes only partition the pieces; matches are
always decided by comparing bytes.

A core with too many pieces for one task is salted. Each task resolves the duplicates it can locally, then splits the
salted pieces into narrower ones with longer cores and emits the distinct ones for the next round. Eventually a core
spans a whole window, so all its pieces are equal.

Texts are filtered at scan time with a compressed id set, so those without duplicates are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    expr,
    inline,
    octet_length,
    pmod,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from hazardloom.errors import require_columns
from hazardloom.functions.sql import aliased_exprs
from hazardloom.llm.anchors import (
    MAX_WINDOW,
    MIN_WINDOW,
    PIECES_TYPE,
    find_pieces,
    cores_per_window,
)
from hazardloom.llm.batches import map_text_batches
from hazardloom.llm.columns import bind_once, text_or_empty, word_count
from hazardloom.llm.deep_shallow import build_suffix_array
from hazardloom.llm.staging import (
    bounded_partition_share,
    is_small,
    broadcast_if_small,
    store,
    store_with_cleanup,
)
from hazardloom.plans.id_sets import IdSet
from hazardloom.plans.joins import null_safe_join
from hazardloom.plans.scratch import MaterializedTable

PIECES_PER_TASK = 32_768
_MIN_PIECES_PER_TASK = 32
_NARROWING_FACTOR = 16
# Ids may be duplicated or null, so the join key also includes the text hash.
_DOC_KEYS = ["doc_id", "text_hash"]
# Numeric key for IdSet filters. Collisions are harmless: they only cause extra texts to be shuffled.
_NUMERIC_DOC_ID_SQL = "coalesce(try_cast(string(doc_id) AS bigint), xxhash64(doc_id))"


class _SuffixArray:
    """Suffix ranks and a longest common prefix (LCP) array, for grouping suffixes by shared prefix."""

    def __init__(self, suffixes: list[bytes]) -> None:
        order, lcp = build_suffix_array(suffixes)
        self._ranks = np.argsort(order)
        self._shared = np.array(lcp, np.int32)
        self.longest_match = np.maximum(self._shared, np.append(self._shared[1:], 0))[
            self._ranks
        ]

    def classes(self, prefix_length: int, indices: np.ndarray) -> np.ndarray:
        return np.cumsum(self._shared < prefix_length)[self._ranks[indices]]


def _find_repeated_spans(
    texts: list[bytes], anchors: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each piece's first duplicate window and the stop of its last one (0 if it has none).

    All windows of a piece overlap, so the bytes in between are covered too.
    """
    forward = _SuffixArray(
        [text[anchor:] for text, anchor in zip(texts, anchors.tolist(), strict=True)]
    )
    backward = _SuffixArray(
        [
            text[:anchor][::-1]
            for text, anchor in zip(texts, anchors.tolist(), strict=True)
        ]
    )
    starts = np.zeros_like(anchors)
    stops = np.zeros_like(anchors)
    for offset in range(cores_per_window(window)):
        candidates = np.flatnonzero(
            (backward.longest_match >= offset)
            & (forward.longest_match >= window - offset)
        )
        if len(candidates):
            window_keys = backward.classes(offset, candidates) * (
                len(texts) + 1
            ) + forward.classes(window - offset, candidates)
            duplicates = candidates[pd.Index(window_keys).duplicated(keep=False)]
            starts[duplicates] = anchors[duplicates] - offset
            stops[duplicates] = np.maximum(
                stops[duplicates], starts[duplicates] + window
            )
    return starts, stops


def _narrow_pieces(pieces: pa.Table, window: int, band: int) -> pa.Table:
    """Split ``pieces`` into distinct narrower pieces, one per band of anchor offsets within the window.

    The new core is the range around the anchor that all windows in a band share. Identical pieces can be dropped
    because they have already been marked as duplicates of each other.
    """
    distinct_pieces = {}
    for piece in pieces.to_pylist():
        text, anchor = piece["text"], piece["anchor"]
        min_offset = anchor + window - len(text)
        for low in range(min_offset - min_offset % band, anchor + 1, band):
            high = min(low + band, cores_per_window(window)) - 1
            offset = min(high, anchor)
            subtext = text[anchor - offset : anchor + window - max(low, min_offset)]
            if (offset, subtext) not in distinct_pieces:
                core = (
                    xxhash.xxh3_64_intdigest(
                        text[anchor - low : anchor + window - high], seed=low
                    )
                    >> 1
                )
                start = piece["start"] + anchor - offset
                distinct_pieces[offset, subtext] = piece | {
                    "core": core,
                    "start": start,
                    "anchor": offset,
                    "text": subtext,
                }
    return pa.Table.from_pylist(list(distinct_pieces.values()), pieces.schema)


def _resolve_local_repeats(
    window: int, band: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans as rows with null ``text``, then the pieces still to be compared across tasks."""
    if not (input_batches := list(batches)):
        return
    pieces = pa.Table.from_batches(input_batches)
    matched = pieces.filter(pd.Index(pieces["core"].to_numpy()).duplicated(keep=False))
    if len(matched):
        starts, stops = _find_repeated_spans(
            matched["text"].to_pylist(), matched["anchor"].to_numpy(), window
        )
        span_cols = {
            "start": matched["start"].to_numpy() + starts,
            "size": stops - starts,
            "text": pa.nulls(len(matched)),
        }
        spans = pa.table(
            {name: span_cols.get(name, matched[name]) for name in pieces.column_names}
        )
        yield from spans.cast(pieces.schema).filter(stops > 0).to_batches()
    yield from _narrow_pieces(
        pieces.filter(pieces["is_salted"]), window, band
    ).to_batches()


def _find_duplicate_cores(pieces: DataFrame) -> MaterializedTable:
    return store(
        pieces.groupBy("core").count().where("count > 1"), n_pieces="sum(count)"
    )


def _build_doc_id_set(df: DataFrame) -> IdSet:
    return IdSet.of(df.select(*aliased_exprs(number=_NUMERIC_DOC_ID_SQL)), "number")


def _extract_piece_text(texts: DataFrame, piece_index: DataFrame) -> DataFrame:
    """Return the pieces in ``piece_index``, each with its ``text`` sliced from the source document."""

    def slice_pieces(data: Column) -> Column:
        def with_text(piece: Column) -> Column:
            return piece.withField(
                "text", substring(data, piece["start"] + 1, piece["size"])
            )

        return transform("pieces", with_text)

    doc_pieces = piece_index.groupBy(*_DOC_KEYS).agg(
        expr("collect_set(struct(core, count, start, size, anchor)) AS pieces")
    )
    joined = null_safe_join(
        _build_doc_id_set(piece_index).thin_out(texts, "number"),
        doc_pieces.hint("merge"),
        _DOC_KEYS,
    )
    return joined.select(
        *_DOC_KEYS, inline(bind_once(col("text").cast("binary"), slice_pieces))
    )


def _iter_overlapping_spans(
    texts: DataFrame, window: int, task_pieces: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of overlapping spans (``start``, ``size``) that together cover all duplicate windows."""
    doc_pieces = map_text_batches(
        texts,
        _DOC_KEYS,
        "text",
        lambda batch: (find_pieces(batch, window),),
        f"pieces {PIECES_TYPE}",
    )
    piece_index = store(doc_pieces.select(*_DOC_KEYS, inline("pieces"))).frame
    yield piece_index.where("n_periodic > 0").select(
        *_DOC_KEYS, "start", col("n_periodic").alias("size")
    )

    duplicate_cores = _find_duplicate_cores(piece_index)
    band = cores_per_window(window)
    pieces = _extract_piece_text(
        texts,
        store(piece_index.join(broadcast_if_small(duplicate_cores), "core")).frame,
    )
    while duplicate_cores.n_rows:
        n_pieces = duplicate_cores.measures["n_pieces"]
        band = -(-band // _NARROWING_FACTOR)
        capacity = bounded_partition_share(
            texts.sparkSession, n_pieces, _MIN_PIECES_PER_TASK, task_pieces
        )
        # Several large cores can hash to the same partition, so no single core may use a task's full capacity.
        bucket_size = max(capacity // 2, 2)
        salt = pmod(xxhash64(*_DOC_KEYS, "start"), ceil(col("count") / bucket_size))
        flagged = pieces.withColumn("is_salted", col("count") > bucket_size)
        partitioned = flagged.repartition(n_pieces // capacity + 1, "core", salt)
        round_result = store(
            partitioned.mapInArrow(
                partial(_resolve_local_repeats, window, band),
                partitioned.schema.toNullable(),
            ),
            n_open="count(text)",
        )
        yield round_result.frame.where("text IS NULL").select(
            *_DOC_KEYS, "start", "size"
        )
        if not round_result.measures["n_open"]:
            return
        unresolved = round_result.frame.where("text IS NOT NULL").drop("count")
        duplicate_cores = _find_duplicate_cores(unresolved)
        pieces = unresolved.join(broadcast_if_small(duplicate_cores), "core")


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's ``spans``. With starts and stops sorted separately, a start past the previous stop is a gap."""
    grouped = spans.groupBy(*_DOC_KEYS).agg(
        expr("collect_set(struct(start, start + size AS stop)) AS marks")
    )
    endpoints = grouped.selectExpr(
        *_DOC_KEYS,
        "sort_array(marks.start) AS opens",
        "sort_array(marks.stop) AS closes",
    )
    merged_bounds = aliased_exprs(
        start="filter(opens, (at, i) -> i = 0 OR at > closes[i - 1])",
        stop="filter(closes, (at, i) -> i = size(opens) - 1 OR opens[i + 1] > at)",
    )
    return endpoints.select(*_DOC_KEYS, arrays_zip(*merged_bounds).alias("spans"))


def _find_duplicate_spans(
    texts: DataFrame, window: int, task_pieces: int
) -> MaterializedTable:
    """Return one row of merged ``spans`` for each text that contains a duplicate window."""
    return store_with_cleanup(
        texts.sparkSession,
        lambda: _merge_overlapping_spans(
            reduce(DataFrame.union, _iter_overlapping_spans(texts, window, task_pieces))
        ),
    )


def _find_removal_and_notice_spans(
    texts: DataFrame, window: int, notice_window: int, task_pieces: int
) -> MaterializedTable:
    """Find the ``removed`` and ``noticed`` spans. The former lie within the latter, so few texts need a second pass."""
    noticed = _find_duplicate_spans(texts, notice_window, task_pieces)
    if notice_window == window:
        return store(
            noticed.frame.selectExpr(*_DOC_KEYS, "spans AS noticed", "spans AS removed")
        )
    candidate_ids = _build_doc_id_set(
        noticed.frame.where(
            f"exists(spans, span -> span.stop - span.start >= {window})"
        )
    )
    removed = _find_duplicate_spans(
        candidate_ids.thin_out(texts, "number"), window, task_pieces
    )
    return store(
        null_safe_join(
            noticed.frame.toDF(*_DOC_KEYS, "noticed"),
            broadcast_if_small(removed).toDF(*_DOC_KEYS, "removed"),
            _DOC_KEYS,
            "left",
        )
    )


def _join_duplicate_spans(texts: DataFrame, spans: MaterializedTable) -> DataFrame:
    if is_small(spans):
        joined = null_safe_join(texts, broadcast_if_small(spans), _DOC_KEYS, "left")
    else:
        affected_ids = _build_doc_id_set(spans.frame)
        affected_texts = null_safe_join(
            affected_ids.thin_out(texts, "number"), spans.frame, _DOC_KEYS, "left"
        )
        joined = affected_texts.unionByName(
            affected_ids.left_out(texts, "number"), allowMissingColumns=True
        )
    return joined.withColumns(
        {name: coalesce(name, array()) for name in ("removed", "noticed")}
    )


def _slice_bytes(data: Column, start: Column, stop: Column) -> Column:
    """Return a byte range as a string, since Spark only joins and splits strings. Binary/string casts are lossless."""
    return substring(data, start + 1, stop - start).cast("string")


def _remove_duplicate_spans(data: Column) -> Column:
    starts = array_prepend("removed.stop", 0)
    stops = array_append("removed.start", octet_length(data))
    return array_join(
        zip_with(starts, stops, lambda start, stop: _slice_bytes(data, start, stop)), ""
    ).cast("binary")


def _with_word_counts(data: Column) -> Column:
    def add_word_count(span: Column) -> Column:
        return span.withField(
            "n_words", word_count(_slice_bytes(data, span["start"], span["stop"]))
        )

    return transform("noticed", add_word_count)


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    *,
    notice_window: int | None = None,
    task_pieces: int = PIECES_PER_TASK,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs elsewhere, in the same or another text.

    All occurrences are removed, including the first. Texts are read as UTF-8 and never truncated, null is treated as
    empty, and matches never cross text boundaries. Each row of ``docs`` is a separate text, so duplicate rows match
    each other. Each output row has ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and ``stop``
    byte offsets, and the ``kept`` bytes. ``kept`` is binary because a span can end inside a multi-byte character.

    ``noticed`` lists the maximal spans that ``notice_window`` would remove, each with its ``n_words``, including
    partial words. A shorter ``notice_window`` therefore reports duplicates without removing them. Other columns are
    ignored, and empty input gives empty output. ``task_pieces`` limits memory use and doesn't affect results.
    """
    require_columns(docs, "doc_id", "text")
    notice_window = window if notice_window is None else notice_window
    if not MIN_WINDOW <= notice_window <= window <= MAX_WINDOW:
        raise ValueError(
            f"Windows need {MIN_WINDOW} to {MAX_WINDOW} bytes, and that for notices can't be the longer."
        )
    if task_pieces < 2:
        raise ValueError("A task needs two pieces or more.")
    text = text_or_empty()
    texts = docs.select(
        "doc_id",
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *aliased_exprs(number=_NUMERIC_DOC_ID_SQL),
    )
    return _join_duplicate_spans(
        texts, _find_removal_and_notice_spans(texts, window, notice_window, task_pieces)
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "removed",
        bind_once(col("text").cast("binary"), _remove_duplicate_spans).alias("kept"),
        bind_once(col("text").cast("binary"), _with_word_counts).alias("noticed"),
    )
