"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

Pieces are hash-partitioned into streams of bounded size, and each stream is packed by one task in a single pass. The
task needs only piece lengths and keeps a fixed number of bins open (Csirik and Johnson, "Bounded Space On-Line Bin
Packing: Best Is Better than First", 2001).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from hazardloom.errors import DataValidationError, require_columns
from hazardloom.functions.sql import literal_col
from hazardloom.llm.staging import broadcast_if_small, store
from hazardloom.plans.workers import ship_package

PIECES_PER_STREAM = 65_536


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Tracks up to ``max_open`` non-full bins. Bit ``n`` of the bitset is set if a bin has exactly ``n`` free slots."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._bitset = 0
        self._by_space: defaultdict[int, list[int]] = defaultdict(list)
        self._n_open = self._n_begun = 0

    def _take(self, free_space: int) -> int:
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._bitset ^= 1 << free_space
        self._n_open -= 1
        return bin_id

    def _put(self, free_space: int, bin_id: int) -> None:
        if self._n_open == self._max_open:
            self._take(_lowest_set_bit(self._bitset))
        self._by_space[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self._n_open += 1

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fit bin and return the bin id and offset.

        If no bin fits, start a new one, closing the fullest open bin if needed to stay within ``max_open``.
        """
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._n_begun
            self._n_begun += 1
        if free_space > length:
            self._put(free_space - length, bin_id)
        return bin_id, self._capacity - free_space


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    open_bins: int = 1024,
    stream_pieces: int = PIECES_PER_STREAM,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, replacing columns of those names and keeping all others.

    Each row needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``DataValidationError``. Sequences are filled contiguously from offset 0. Duplicate rows are packed separately, and
    ids may be null. The result is independent of input partitioning, and empty input yields an empty result.
    """
    require_columns(pieces, "doc_id", "piece", "length")
    ship_package(pieces.sparkSession)
    passthrough_names = pieces.drop("sequence_id", "offset").columns
    aliased_cols = [
        literal_col(name).alias(f"carried_{i}")
        for i, name in enumerate(passthrough_names)
    ]
    with_row_ids = pieces.select(
        "doc_id",
        "piece",
        "length",
        monotonically_increasing_id().alias("number"),
        *aliased_cols,
    )
    stored = store(
        with_row_ids,
        misfits=f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})",
    )
    if stored.measures["misfits"]:
        raise DataValidationError(f"Every piece needs a length from 1 to {capacity}.")
    n_streams = stored.n_rows // stream_pieces + 1
    # Split each stream into waves that fit in the open bins, each sorted longest first so short pieces fill the gaps.
    n_waves = stored.n_rows // (n_streams * 2 * open_bins) + 1

    def hash_bucket(col_name: str, n_buckets: int) -> Column:
        return (
            pmod(xxhash64(lit(col_name), "doc_id", "piece"), lit(n_buckets))
            .cast("int")
            .alias(col_name)
        )

    def pack_stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            bin_ids, offsets = np.array(
                [bins.place(length) for length in batch["length"].to_pylist()]
            ).T
            sequence_ids = bin_ids * n_streams + batch["stream"].to_numpy()
            yield pa.record_batch(
                {
                    "number": batch["number"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    bucketed = stored.frame.select(
        "*", hash_bucket("stream", n_streams), hash_bucket("wave", n_waves)
    )
    ordered = bucketed.repartitionById(n_streams, "stream").sortWithinPartitions(
        "wave", desc("length"), "doc_id", "piece"
    )
    placements = ordered.select("number", "length", "stream").mapInArrow(
        pack_stream, "number long, sequence_id long, offset long"
    )
    restored_cols = [
        col(f"carried_{i}").alias(name) for i, name in enumerate(passthrough_names)
    ]
    return stored.frame.join(broadcast_if_small(store(placements)), "number").select(
        *restored_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sequences = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
