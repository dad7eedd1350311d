"""Training rows packed into cached, size-bounded blocks for iterative model fitting.

Rows are shuffled once. Each later pass broadcasts the current parameters and collects small aggregates, using a
tree reduction when there are many blocks. A lost block is recomputed from its lineage with exactly the same rows.

A scan gives each block the prefix and suffix sums over the other blocks. With many blocks it also runs as a tree of
tasks, and its results are shuffled to the partitions that cache the blocks. A pass therefore collects and broadcasts
no more data for a million blocks than for ``maxFanIn`` blocks.
"""

from __future__ import annotations

import copy
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, count, groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from hazardloom.errors import DataValidationError, require_columns
from hazardloom.functions.numbers import finite_or_null_sql
from hazardloom.functions.sql import array_literal, aliased_exprs, quoted
from hazardloom.kernels.block import SINGLE_BLOCK_TOTALS, NO_OUTCOME, BlockTotals, Block
from hazardloom.plans import sizing
from hazardloom.plans.concurrency import acquire_cached, release_cached
from hazardloom.plans.payloads import (
    PACKED_SCHEMA,
    as_binary,
    binary_views,
    unpack_by_number,
    pack,
    pack_all,
    unpack,
)
from hazardloom.plans.scans import ScanContext, tree_scan
from hazardloom.plans.slices import find_slice_boundaries, with_group_hash
from hazardloom.plans.workers import with_memory_release, ship_package

_MIN_FAN_IN = 4
# A partition that is split into blocks reserves this multiple of the block numbers it is expected to need.
_SPARE_BLOCK_NUMBERS = 64
# Features are stored outside the pickled payload so that tasks can read them zero-copy.
_PACKED_BLOCK_SCHEMA = f"{PACKED_SCHEMA}, features binary"

SharedTies = dict[int, tuple[int, int]]


def select_block_columns(
    df: DataFrame,
    key: str,
    labels: str = "array()",
    keep: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Select the columns ``Block.from_arrow`` expects. Rows without a valid outcome are kept for feature screening."""
    require_columns(df, key, "duration", "event", "features")
    has_outcome = f"{finite_or_null_sql('duration')} IS NOT NULL AND try_cast(event AS double) IN (0, 1)"
    columns = aliased_exprs(
        duration=f"if({has_outcome}, double(duration), NULL)",
        event=f"tinyint(if({has_outcome}, double(event), {NO_OUTCOME}))",
        labels=f"cast({labels} AS array<double>)",
        draw=f"xxhash64({quoted(key)}, 'block', {int(seed)}L)",
    )
    return df.select(*keep, *columns, "features")


def require_rows(n_rows: int) -> int:
    if not n_rows:
        raise DataValidationError("There are no rows to fit on.")
    return n_rows


def _pack_block(block: Block) -> pa.RecordBatch:
    outcomes = pack(block.number, replace(block, features=block.features[:0]))
    return outcomes.append_column("features", as_binary(block.features.ravel().data))


def _decode_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, Block]]:
    """Yield ``(number, block)`` pairs. The features are read-only views of the batch."""
    for (number, block), feature_buffer in zip(
        unpack([batch]), binary_views(batch["features"]), strict=True
    ):
        yield number, replace(
            block, features=np.frombuffer(feature_buffer).reshape(len(block.event), -1)
        )


def _finalize_groups(
    finish: Callable[[list], Any], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for number, partials in groupby(unpack(batches), key=lambda item: item[0]):
        yield pack(number, finish([value for _, value in partials]))


def _chunk_by_duration(
    batches: Iterable[pa.RecordBatch], most_rows: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Split rows sorted by ascending duration into ``(chunk, is_tied)`` pairs of at most ``most_rows`` rows.

    Rows with equal durations stay in one chunk unless they exceed ``most_rows``. Such a tie is split across chunks
    that contain no other duration and have ``is_tied`` set.
    """
    buffered, tied_duration = None, None
    for batch in chain(batches, [None]):
        if batch is not None:
            buffered = pa.Table.from_batches(
                [*(buffered.to_batches() if buffered else ()), batch]
            )
        while buffered and len(buffered) > (0 if batch is None else most_rows):
            durations = buffered["duration"][: most_rows + 1].to_numpy()
            if len(buffered) > most_rows and durations[0] == durations[-1]:
                tied_duration = durations[0]
            if durations[0] == tied_duration:
                chunk_size = np.searchsorted(
                    durations[:most_rows], tied_duration, side="right"
                )
            else:
                split_on_duration = len(buffered) > most_rows and not np.isnan(
                    durations[-1]
                )
                chunk_size = (
                    np.searchsorted(durations, durations[-1])
                    if split_on_duration
                    else most_rows
                )
            yield buffered[:chunk_size], durations[0] == tied_duration
            buffered = buffered[chunk_size:]


def _chunk_by_row_count(
    batches: Iterable[pa.RecordBatch], most_rows: int
) -> Iterator[tuple[pa.Table, bool]]:
    buffered = None
    for batch in chain(batches, [None]):
        if batch is not None:
            buffered = pa.Table.from_batches(
                [*(buffered.to_batches() if buffered else ()), batch]
            )
        while buffered and len(buffered) > (0 if batch is None else most_rows):
            yield buffered[:most_rows], False
            buffered = buffered[most_rows:]


@dataclass(frozen=True)
class _Layout:
    """The mapping from partitions to numbered blocks.

    By default each partition is one block. If ``most_rows`` is set, a partition reserves ``n_each`` block numbers and
    is split into blocks of at most that size, sorted by the SQL expressions in ``order`` if given, otherwise by time.
    ``shared_ties`` maps each partition holding part of a large tie to that tie's first partition and partition count.
    If it is non-empty, partitions reserve twice as many block numbers. A tie's events all precede its other rows.
    """

    n_parts: int
    shared_ties: SharedTies = field(default_factory=dict)
    n_each: int = 1
    most_rows: int | None = None
    order: Sequence[str] = ()
    has_products: bool = False

    @property
    def n_numbers(self) -> int:
        return self.n_parts * self.n_each * (2 if self.shared_ties else 1)

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # groupby gives the partition ID without retaining the first batch, which for wide rows is as large as a block.
        for part, part_batches in groupby(
            filter(len, batches), key=lambda batch: batch["part"][0].as_py()
        ):
            yield from self._pack_part(part, part_batches)

    def _pack_part(
        self, part: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunk_fn = _chunk_by_row_count if self.order else _chunk_by_duration
        chunks = [(batches, False)]
        if self.most_rows:
            chunks = (
                (rows.to_batches(), is_tied)
                for rows, is_tied in chunk_fn(batches, self.most_rows)
            )
        first_part, n_tie_parts = self.shared_ties.get(
            part, (part if self.shared_ties else 0, 0)
        )
        event_numbers = count((first_part + part) * self.n_each)
        non_event_numbers = (
            count((first_part + part + n_tie_parts) * self.n_each)
            if n_tie_parts
            else event_numbers
        )
        for rows, is_tied in chunks:
            block = replace(Block.from_batches(rows), has_products=self.has_products)
            sub_blocks = [(block, event_numbers)]
            if is_tied or n_tie_parts:
                tied_duration = float(block.duration[0])
                n_events = np.count_nonzero(block.event == 1)
                block.reorder(np.argsort(block.event != 1, kind="stable"))
                events = block.take(slice(n_events))
                non_events = block.take(slice(n_events, None))
                sub_blocks = [
                    (replace(events, tie=tied_duration), event_numbers),
                    (non_events, non_event_numbers),
                ]
            for sub_block, block_numbers in sub_blocks:
                if len(sub_block.event):
                    yield _pack_block(replace(sub_block, number=next(block_numbers)))


@dataclass(frozen=True)
class SingleBlock:
    """A task-local implementation of the ``Blocks`` passes, for data that fits in one in-memory block."""

    block: Block
    is_single = True

    def reduce(
        self,
        work: Callable[[Block], Any],
        merge: Callable[[list], Any],
        result_bytes: int = 0,
    ) -> Any:
        return merge([work(self.block)])

    def reduce_each(
        self,
        work: Callable[[Block], Iterable],
        merge: Callable[[list], Any],
        result_bytes: int,
    ) -> list:
        return [merge([entry]) for entry in work(self.block)]

    def reduce_streams(
        self,
        work: Callable[[Iterable[Block]], Iterable],
        merge: Callable,
        result_bytes: int,
    ) -> list:
        return [merge([entry]) for entry in work([self.block])]

    @contextmanager
    def scanned(self, total: Callable[[Block], np.ndarray]) -> Iterator[SingleBlock]:
        yield SingleBlock(
            replace(self.block, around=(*self.block.around, SINGLE_BLOCK_TOTALS))
        )

    def can_gather(self, n_rows: int, width: int) -> bool:
        return True

    def gather(
        self,
        work: Callable[[Block], Iterable[tuple]],
        finish: Callable[[list], Any],
        n_groups: int,
    ) -> dict:
        return {number: finish([value]) for number, value in work(self.block)}


class Blocks:
    """Cached blocks holding ``n_rows`` rows of ``width`` features. Use as a context manager to release the cache."""

    def __init__(
        self, rows: DataFrame, n_rows: int, width: int, part: str, layout: _Layout
    ) -> None:
        self.spark = rows.sparkSession
        self.n_rows = n_rows
        self.width = width
        self._layout = layout
        ship_package(self.spark)
        keyed_df = rows.selectExpr(
            "duration", "event", "features", "labels", "draw", f"int({part}) AS part"
        )
        partitioned_df = keyed_df.repartitionById(layout.n_parts, "part")
        if layout.most_rows:
            time_order = asc_nulls_last("duration"), desc("event"), "draw"
            partitioned_df = partitioned_df.sortWithinPartitions(
                *map(expr, layout.order), *time_order
            )
        packed_df = partitioned_df.mapInArrow(
            with_memory_release(layout.pack), _PACKED_BLOCK_SCHEMA
        )
        self._fan_in = max(2, sizing.limit(self.spark, sizing.MAX_FAN_IN))
        # Spark loses the partitioning across a Python UDF. Repartition again so scans can join the cache in place.
        needs_repartition = layout.n_numbers > self._fan_in and not layout.order
        self._frame = acquire_cached(
            self._at_home(packed_df) if needs_repartition else packed_df
        )
        # One entry per scan: its results keyed by block number, or the name of the column that holds them.
        self._scans: tuple[dict[int, BlockTotals] | str, ...] = ()

    def _at_home(self, numbered_df: DataFrame) -> DataFrame:
        partition_id = expr(
            f"int(number div {self._layout.n_numbers // self._layout.n_parts})"
        )
        return numbered_df.withColumn("home", partition_id).repartitionById(
            self._layout.n_parts, "home"
        )

    @classmethod
    def by_time(
        cls,
        rows: DataFrame,
        width: int,
        n_rows: int | None = None,
        *,
        has_products: bool = False,
    ) -> Blocks:
        """Range-partition rows by duration into blocks numbered in time order. A large tie spans several blocks.

        If ``n_rows`` is omitted, the rows are counted and an empty input raises ``DataValidationError``.
        """
        n_rows = require_rows(rows.count()) if n_rows is None else n_rows
        spark = rows.sparkSession
        slice_rows = sizing.array_slice_rows(spark, n_rows, width)
        max_rows = sizing.max_array_rows_in_memory(spark, width)
        hashed_df = with_group_hash(rows, ())
        (boundaries,) = find_slice_boundaries(
            hashed_df, ["duration"], n_rows, slice_rows, closely=slice_rows >= max_rows
        )
        parts_per_slice = [
            boundaries.ties.get(slice_id, 1) for slice_id in range(len(boundaries) + 1)
        ]
        *first_parts, n_timed_parts = np.cumsum([0, *parts_per_slice]).tolist()
        n_parts = max(n_timed_parts, n_rows // slice_rows)
        tie_spans = [
            (first, n)
            for first, n in zip(first_parts, parts_per_slice, strict=True)
            if n > 1
        ]
        shared_ties = {
            first + index: (first, n) for first, n in tie_spans for index in range(n)
        }
        layout = _Layout(n_parts, shared_ties, has_products=has_products)
        if slice_rows > max_rows:
            layout = replace(
                layout,
                n_each=_SPARE_BLOCK_NUMBERS * math.ceil(slice_rows / max_rows),
                most_rows=max_rows,
            )
        partition_sql = f"{array_literal(first_parts, 'int')}[_slice] + pmod(draw, {array_literal(parts_per_slice, 'int')}[_slice])"
        sliced_df = boundaries.number(hashed_df, "_slice", uncut=0)
        return cls(
            sliced_df,
            n_rows,
            width,
            f"if(duration IS NULL, pmod(draw, {n_parts}), {partition_sql})",
            layout,
        )

    @classmethod
    def by_shard(
        cls, rows: DataFrame, width: int, n_rows: int, n_shards: int, n_fits: int
    ) -> Blocks:
        """Partition rows into whole shards for ``reduce_streams``. A row's shard is ``draw`` modulo ``n_shards``.

        A partition too large for task memory is split into blocks ordered by shard and ``draw``. If there are at
        least as many fits as shards and all rows fit in one task, they form a single block for ``spread``.
        """
        spark = rows.sparkSession
        shard_sql = f"pmod(draw, {n_shards})"
        max_rows = sizing.max_array_rows_in_memory(spark, width)
        n_parts = min(
            n_shards, max(sizing.task_count(spark, n_rows, width), n_rows // max_rows)
        )
        if n_rows <= max_rows and (
            n_fits >= n_shards or sizing.fits_one_task(spark, n_rows, 1, width)
        ):
            n_parts = 1
        layout = _Layout(n_parts, order=(shard_sql, "draw"))
        if n_rows > max_rows:
            layout = replace(
                layout, n_each=math.ceil(n_rows / max_rows), most_rows=max_rows
            )
        return cls(rows, n_rows, width, f"pmod({shard_sql}, {n_parts})", layout)

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_: object) -> None:
        release_cached(self._frame)

    @property
    def is_single(self) -> bool:
        return self._layout.n_numbers == 1

    @property
    def n_tasks(self) -> int:
        return self._layout.n_parts

    def reduce(
        self,
        work: Callable[[Block], Any],
        merge: Callable[[list], Any],
        result_bytes: int = 0,
        by_entry: bool = False,
    ) -> Any:
        """Apply ``work`` to each block and merge the results. ``merge`` receives consecutive results in block order."""
        n_numbers = self._layout.n_numbers
        pack_fn = (
            partial(_pack_block_entries, work, n_numbers)
            if by_entry
            else partial(_pack_block_result, work)
        )
        with self.rows(pack_fn, PACKED_SCHEMA) as results:
            merged = self._merge(results, n_numbers, merge, result_bytes)
        if by_entry:
            return merged
        return merged[0] if merged else merge([])

    def reduce_each(
        self,
        work: Callable[[Block], Iterable],
        merge: Callable[[list], Any],
        result_bytes: int,
    ) -> list:
        """Reduce each entry yielded by ``work`` separately, so that a task holds only one entry at a time."""
        return self.reduce(work, merge, result_bytes, True)

    def reduce_streams(
        self,
        work: Callable[[Iterable[Block]], Iterable],
        merge: Callable,
        result_bytes: int,
    ) -> list:
        """Stream each partition's blocks through ``work`` in order, and reduce the entries it yields.

        Each entry is sent and merged separately. ``result_bytes`` is the combined size of all entries.
        """
        n_parts = self._layout.n_parts
        with self._map(
            partial(_pack_partition_results, work, self._layout.n_each, n_parts),
            PACKED_SCHEMA,
        ) as results:
            return self._merge(results, n_parts, merge, result_bytes)

    def _merge(
        self,
        results: DataFrame,
        n_numbers: int,
        merge: Callable[[list], Any],
        result_bytes: int,
    ) -> list:
        """Tree-reduce the partial results to one value per entry.

        An entry's partial results use the ``n_numbers`` consecutive numbers starting at ``entry * n_numbers``.
        """
        fan_in_by_memory = sizing.limit(self.spark, sizing.MAX_MERGE_BYTES) // max(
            result_bytes, 1
        )
        fan_in = min(max(fan_in_by_memory, _MIN_FAN_IN), self._fan_in)

        def merge_group(parent_key: tuple, group: pa.Table) -> pa.Table:
            return pack_all(
                [(parent_key[0].as_py(), merge(list(unpack_by_number(group).values())))]
            )

        while n_numbers > fan_in:
            n_parents = math.ceil(n_numbers / fan_in)
            parent_id = expr(
                f"(number div {n_numbers}) * {n_parents} + (number % {n_numbers}) div {fan_in}"
            )
            partitioned_df = results.withColumn("parent", parent_id).repartition(
                min(n_parents, self._layout.n_parts), "parent"
            )
            results, n_numbers = (
                partitioned_df.groupBy("parent").applyInArrow(
                    merge_group, PACKED_SCHEMA
                ),
                n_parents,
            )
        entries = groupby(
            unpack_by_number(results).items(), key=lambda item: item[0] // n_numbers
        )
        return [merge([value for _, value in partials]) for _, partials in entries]

    @contextmanager
    def scanned(self, total: Callable[[Block], np.ndarray]) -> Iterator[Blocks]:
        """Yield a view in which each block has the prefix and suffix sums of ``total`` appended to its ``around``."""
        view = copy.copy(self)
        if self.is_single:
            view._scans = (*self._scans, {0: SINGLE_BLOCK_TOTALS})
            yield view
            return
        totals = self.rows(
            partial(_pack_block_result, partial(_block_total_as_segment, total)),
            PACKED_SCHEMA,
        )
        with totals as leaves, tree_scan(
            leaves, self._layout.n_numbers, self._fan_in
        ) as contexts:
            if isinstance(contexts, dict):
                view._scans = (
                    *self._scans,
                    {number: context.around() for number, context in contexts.items()},
                )
            else:
                scan_col = f"scan_{len(self._scans)}"
                agg_exprs = aliased_exprs(
                    **{scan_col: "collect_list(struct(number, payload))"}
                )
                contexts_df = (
                    self._at_home(contexts)
                    .groupBy("home")
                    .agg(*agg_exprs)
                    .hint("shuffle_hash")
                )
                view._scans, view._frame = (*self._scans, scan_col), self._frame.join(
                    contexts_df, "home"
                )
            yield view

    def can_gather(self, n_rows: int, width: int) -> bool:
        return n_rows <= sizing.max_array_rows_in_memory(self.spark, width)

    def gather(
        self,
        work: Callable[[Block], Iterable[tuple]],
        finish: Callable[[list], Any],
        n_groups: int,
    ) -> dict:
        """Group the ``(group number, value)`` pairs from ``work`` and apply ``finish`` to each group in one task.

        The results are collected to the driver, so they must be small.
        """
        with self.rows(
            partial(_pack_numbered_parts, work), PACKED_SCHEMA
        ) as partials_df:
            n_tasks = max(1, min(n_groups, self.spark.sparkContext.defaultParallelism))
            partitioned_df = partials_df.repartitionById(
                n_tasks, col("number").cast("int")
            ).sortWithinPartitions("number")
            results_df = partitioned_df.mapInArrow(
                with_memory_release(partial(_finalize_groups, finish)), PACKED_SCHEMA
            )
            return dict(unpack(results_df.toArrow().to_batches()))

    def spread(self, work: Callable[[SingleBlock, Any], Any], items: Sequence) -> list:
        """Process independent ``items`` in parallel tasks, replicating the block to each. Requires a single block."""
        n_tasks = max(
            1, min(len(items), 2 * self.spark.sparkContext.defaultParallelism)
        )

        def process_items(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for task_index, block in chain.from_iterable(map(_decode_blocks, batches)):
                for index in range(task_index, len(items), n_tasks):
                    yield pack(index, work(SingleBlock(block), items[index]))

        replicated_df = self._frame.withColumn(
            "number", expr(f"explode(sequence(0, {n_tasks - 1}))")
        )
        return list(
            unpack_by_number(
                replicated_df.repartitionById(n_tasks, "number").mapInArrow(
                    process_items, PACKED_SCHEMA
                )
            ).values()
        )

    def rows(
        self, work: Callable[[Block], Iterable[pa.RecordBatch]], schema: str
    ) -> AbstractContextManager[DataFrame]:
        """Flat-map ``work`` over the blocks. The resulting DataFrame is only valid inside the ``with`` statement."""
        return self._map(partial(_flat_map_blocks, work), schema)

    @contextmanager
    def _map(
        self, work: Callable[[Iterator[Block]], Iterable[pa.RecordBatch]], schema: str
    ) -> Iterator[DataFrame]:
        # Safe to broadcast: ``work`` captures model parameters, never rows, and each scan holds the sums of at most
        # ``maxFanIn`` blocks here.
        broadcast_state = self.spark.sparkContext.broadcast(
            cloudpickle.dumps((work, self._scans))
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            work_fn, scans = pickle.loads(broadcast_state.value)
            yield from work_fn(_unpack_blocks(batches, scans))

        try:
            yield self._frame.mapInArrow(with_memory_release(process_partition), schema)
        finally:
            broadcast_state.destroy()


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], scans: Sequence[dict[int, BlockTotals] | str]
) -> Iterator[Block]:
    def lookup_totals(entries: pa.ListScalar, number: int) -> BlockTotals:
        (payload,) = (
            entry["payload"] for entry in entries.as_py() if entry["number"] == number
        )
        context: ScanContext = pickle.loads(payload)
        return context.around()

    for batch in batches:
        for row_index, (number, block) in enumerate(_decode_blocks(batch)):
            scan_totals = (
                (
                    lookup_totals(batch[scan][row_index], number)
                    if isinstance(scan, str)
                    else scan[number]
                )
                for scan in scans
            )
            yield replace(block, around=tuple(scan_totals))


def _flat_map_blocks(
    work: Callable[[Block], Iterable[pa.RecordBatch]], blocks: Iterable[Block]
) -> Iterator:
    return chain.from_iterable(map(work, blocks))


def _block_total_as_segment(
    total: Callable[[Block], np.ndarray], block: Block
) -> list[tuple]:
    return [(block.tie, total(block))]


def _pack_partition_results(
    work: Callable[[Iterable[Block]], Iterable],
    n_each: int,
    n_parts: int,
    blocks: Iterator[Block],
) -> Iterator[pa.RecordBatch]:
    for part, part_blocks in groupby(blocks, key=lambda block: block.number // n_each):
        yield from map(pack, count(part, n_parts), work(part_blocks))


def _pack_block_entries(
    work: Callable[[Block], Iterable], n_numbers: int, block: Block
) -> Iterator[pa.RecordBatch]:
    return map(pack, count(block.number, n_numbers), work(block))


def _pack_numbered_parts(
    work: Callable[[Block], Iterable[tuple]], block: Block
) -> Iterator[pa.RecordBatch]:
    return (pack(number, value) for number, value in work(block))


def _pack_block_result(
    work: Callable[[Block], Any], block: Block
) -> list[pa.RecordBatch]:
    return [pack(block.number, work(block))]
