"""Array-backed blocks of model rows, row filters, and column statistics that can be merged across blocks."""

from __future__ import annotations

import mmap
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hazardloom.kernels.products import count_terms, has_terms, term_values

NO_OUTCOME = -1

_ARRAY_FIELDS = ("duration", "event", "features", "labels", "draw")
# Each pass makes several copies of its input, so blocks are processed in chunks of this many values to limit memory.
_VALUES_PER_CHUNK = 1 << 18


def rows_per_chunk(width: int) -> int:
    return max(_VALUES_PER_CHUNK // max(width, 1), 1)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, with nulls as NaN."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = combined.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(combined), len(values) // max(len(combined), 1))


def _to_ordered_matrix(vectors: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Compute ``to_matrix(vectors)[order]`` for a permutation of all rows, without a full intermediate copy."""
    width = to_matrix(vectors[:1]).shape[1]
    inverse_order = np.argsort(order)
    matrix = np.empty((len(order), width))
    step = rows_per_chunk(width)
    for start in range(0, len(order), step):
        matrix[inverse_order[start : start + step]] = to_matrix(
            vectors[start : start + step]
        )
    return matrix


def _allocate_mmap_matrix(n_rows: int, width: int) -> np.ndarray:
    """Allocate an off-heap matrix. Memory is committed on write and released as soon as the matrix is unreferenced."""
    buffer = mmap.mmap(-1, 8 * max(n_rows * width, 1), access=mmap.ACCESS_COPY)
    return np.ndarray((n_rows, width), np.float64, buffer)


def _to_mmap_matrix(vectors: pa.Array) -> np.ndarray:
    """Apply ``to_matrix`` in chunks, because filling nulls copies the data and batches of wide rows are large."""
    matrix = _allocate_mmap_matrix(len(vectors), len(vectors[0]))
    step = rows_per_chunk(matrix.shape[1])
    for start in range(0, len(vectors), step):
        matrix[start : start + step] = to_matrix(vectors[start : start + step])
    return matrix


def _stack_and_release(parts: list[np.ndarray]) -> np.ndarray:
    """Compute ``np.vstack(parts)``, popping each part from the list as it is copied so that it can be freed."""
    end = sum(map(len, parts))
    matrix = _allocate_mmap_matrix(end, parts[0].shape[1])
    while parts:
        start = end - len(parts[-1])
        matrix[start:end], end = parts.pop(), start
    return matrix


def _argsort_by_time(
    duration: np.ndarray, event: np.ndarray, tiebreaker: np.ndarray
) -> np.ndarray:
    return np.lexsort((tiebreaker, event, -duration))


class BlockTotals(NamedTuple):
    """A block's own total and the sums over earlier and later blocks. Blocks with the same ``tie`` are summed separately."""

    earlier: np.ndarray
    tied_before: np.ndarray
    own: np.ndarray
    tied_after: np.ndarray
    later: np.ndarray

    @property
    def tied(self) -> np.ndarray:
        return self.tied_before + self.own + self.tied_after

    @property
    def no_earlier(self) -> np.ndarray:
        """The sum over the other blocks whose rows are at risk at this block's event times."""
        return self.tied_before + self.tied_after + self.later

    @property
    def no_later(self) -> np.ndarray:
        """The sum over the other blocks whose risk sets include this block's rows."""
        return self.earlier + self.tied_before + self.tied_after

    def split(self, sizes: Sequence[int]) -> list[BlockTotals]:
        """Split totals that were aggregated as one concatenated array into parts of the given sizes."""
        if not len(self.own):
            return [BlockTotals(*np.zeros((len(self), size))) for size in sizes]
        return [
            BlockTotals(*part)
            for part in np.split(np.array(self), np.cumsum(sizes)[:-1], axis=1)
        ]


# Empty totals for a single-block table, which has no other blocks and never needs its own total.
SINGLE_BLOCK_TOTALS = BlockTotals(*np.zeros((len(BlockTotals._fields), 0)))


@dataclass(frozen=True)
class Block:
    """Rows sorted by descending duration, with censored rows before events, so that risk sets are prefixes.

    ``labels`` holds additional numeric values per row, such as fold assignments, and ``draw`` is a hash of the row key.
    Blocks with the same ``tie`` each contain only a subset of the events tied at one duration. ``around`` holds the
    results of completed scans across all blocks. If ``has_products`` is set, the columns are the ``features`` plus
    their pairwise interaction terms, which are computed on demand.
    """

    duration: np.ndarray
    event: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    draw: np.ndarray
    number: int = 0
    tie: float | None = None
    around: tuple[BlockTotals, ...] = ()
    has_products: bool = False

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Block:
        """Build a block from an Arrow table. ``labels`` and ``draw`` (a tiebreaker for equal outcomes) are optional."""
        duration = table["duration"].to_numpy()
        event = table["event"].to_numpy()
        labels = (
            to_matrix(table["labels"])
            if "labels" in table.column_names
            else np.empty((len(table), 0))
        )
        draw = (
            table["draw"].to_numpy()
            if "draw" in table.column_names
            else np.arange(len(table))
        )
        order = _argsort_by_time(duration, event, draw)
        return cls(
            duration[order],
            event[order],
            _to_ordered_matrix(table["features"], order),
            labels[order],
            draw[order],
        )

    @classmethod
    def from_batches(cls, batches: Iterable[pa.RecordBatch]) -> Block:
        """Like ``from_arrow``, but require all columns and release each batch so features are in memory only once."""
        feature_parts, metadata_parts = [], []
        for batch in filter(len, batches):
            feature_parts.append(_to_mmap_matrix(batch["features"]))
            outcomes = (np.array(batch[name]) for name in ("duration", "event", "draw"))
            metadata_parts.append((*outcomes, to_matrix(batch["labels"]).copy()))
            del batch, outcomes
        duration, event, draw, labels = map(
            np.concatenate, zip(*metadata_parts, strict=True)
        )
        block = cls(duration, event, _stack_and_release(feature_parts), labels, draw)
        block.reorder(_argsort_by_time(duration, event, draw))
        return block

    def reorder(self, order: np.ndarray) -> None:
        """Permute the rows in place, one chunk of columns at a time."""
        step = rows_per_chunk(len(order))
        column_chunks = (
            self.features[:, start : start + step]
            for start in range(0, self.features.shape[1], step)
        )
        for values in (
            self.duration,
            self.event,
            self.labels,
            self.draw,
            *column_chunks,
        ):
            values[...] = values[order]

    @classmethod
    def concatenate(cls, blocks: Sequence[Block]) -> Block:
        return cls(
            *(
                np.concatenate([getattr(block, name) for block in blocks])
                for name in _ARRAY_FIELDS
            )
        )

    def in_time_order(self) -> Block:
        return self.take(_argsort_by_time(self.duration, self.event, self.draw))

    def take(self, rows: np.ndarray | slice) -> Block:
        return replace(
            self, **{name: getattr(self, name)[rows] for name in _ARRAY_FIELDS}
        )

    @property
    def width(self) -> int:
        return (
            count_terms(self.features.shape[1])
            if self.has_products
            else self.features.shape[1]
        )

    def pieces(self) -> Iterator[Block]:
        """Yield row chunks with any interaction terms materialized in ``features``. An empty block yields one chunk."""
        max_rows = rows_per_chunk(self.width)
        for start in range(0, max(len(self.event), 1), max_rows):
            chunk = self.take(slice(start, start + max_rows))
            if self.has_products:
                chunk = replace(
                    chunk,
                    features=term_values(chunk.features, np.arange(self.width)),
                    has_products=False,
                )
            yield chunk

    def stretches(self, max_rows: int) -> list[Block]:
        """Split into consecutive views of at most ``max_rows`` rows. Tied events that span a split get their own views."""
        if len(self.event) <= max_rows:
            return [self]
        continues_tie = (self.duration[1:] == self.duration[:-1]) & (
            self.event[:-1] == 1
        )
        run_bounds = np.flatnonzero(np.concatenate([[True], ~continues_tie, [True]]))
        split_points = np.arange(max_rows, len(self.event), max_rows)
        split_runs = np.searchsorted(
            run_bounds, split_points[continues_tie[split_points - 1]]
        )
        bounds = np.unique(
            np.concatenate(
                [
                    run_bounds[[0, -1]],
                    split_points,
                    run_bounds[split_runs - 1],
                    run_bounds[split_runs],
                ]
            )
        )
        is_tied = np.isin(np.searchsorted(run_bounds, bounds[1:]), split_runs)
        return [
            replace(
                self.take(slice(start, end)),
                tie=float(self.duration[start]) if tied else self.tie,
            )
            for (start, end), tied in zip(pairwise(bounds), is_tied, strict=True)
        ]


@dataclass(frozen=True)
class RowFilter:
    """Filter that selects all rows, or those whose label at ``position`` equals ``value``. Use ``~`` to negate it."""

    position: int | None = None
    value: float = 0
    is_complement: bool = False

    def __invert__(self) -> RowFilter:
        return replace(self, is_complement=not self.is_complement)

    def mask(self, block: Block) -> np.ndarray:
        if self.position is None:
            return np.full(len(block.event), not self.is_complement)
        return (block.labels[:, self.position] == self.value) != self.is_complement

    def complete_cases(
        self, block: Block, columns: np.ndarray, column_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of matching rows that have an outcome and no missing values in ``columns``.

        If given, ``column_mask`` selects which of the ``columns`` to return.
        """
        indices = np.flatnonzero(self.mask(block) & (block.event != NO_OUTCOME))
        if block.has_products:
            indices = indices[has_terms(block.features[indices], columns)]
            return indices, term_values(
                block.features[indices],
                columns if column_mask is None else columns[column_mask],
            )
        values = block.features.take(indices, axis=0).take(columns, axis=1)
        is_complete = ~np.isnan(values @ np.zeros(len(columns)))
        values = (
            values
            if column_mask is None or column_mask.all()
            else values.compress(column_mask, axis=1)
        )
        return (
            (indices, values)
            if is_complete.all()
            else (indices[is_complete], values.compress(is_complete, axis=0))
        )


@dataclass(frozen=True)
class ColumnMoments:
    """Per-column count, mean, sum of squared deviations, range and positive count, ignoring missing values.

    ``checksum`` is a randomly weighted sum of each column's deviations from its mean, used to detect duplicate columns.
    """

    n_rows: int
    n_events: int
    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray
    positive: np.ndarray
    checksum: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, event: np.ndarray) -> ColumnMoments:
        is_missing = np.isnan(values)
        count = len(values) - is_missing.sum(axis=0)
        mean = np.where(is_missing, 0, values).sum(axis=0) / np.maximum(count, 1)
        deviations = np.where(is_missing, 0, values - mean)
        return cls(
            n_rows=len(values),
            n_events=int((event == 1).sum()),
            count=count,
            mean=mean,
            squares=np.einsum("ij,ij->j", deviations, deviations),
            low=np.fmin.reduce(values, axis=0, initial=np.inf),
            high=np.fmax.reduce(values, axis=0, initial=-np.inf),
            positive=(values > 0).sum(axis=0),
            checksum=(
                deviations * np.random.default_rng(0).random((len(values), 1))
            ).sum(axis=0),
        )

    def __add__(self, other: ColumnMoments) -> ColumnMoments:
        count = self.count + other.count
        delta = other.mean - self.mean
        other_weight = other.count / np.maximum(count, 1)
        return ColumnMoments(
            n_rows=self.n_rows + other.n_rows,
            n_events=self.n_events + other.n_events,
            count=count,
            mean=self.mean + delta * other_weight,
            squares=self.squares + other.squares + delta**2 * self.count * other_weight,
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
            positive=self.positive + other.positive,
            checksum=self.checksum + other.checksum,
        )

    def variance(self, ddof: int = 1) -> np.ndarray:
        """Return the per-column variance, which is exactly zero for constant or empty columns."""
        return np.where(
            self.low < self.high, self.squares / np.maximum(self.count - ddof, 1), 0.0
        )


def add_up(results: Sequence[Sequence]) -> list:
    """Sum equal-length result lists from multiple blocks element-wise."""
    return [sum(entries[1:], entries[0]) for entries in zip(*results, strict=True)]
