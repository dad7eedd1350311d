"""Size limits for tasks and broadcasts. Each limit can be overridden in the Spark session config."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

MIN_SLICE_ROWS = "spark.hazardloom.minSliceRows"
MAX_SLICE_ROWS = "spark.hazardloom.maxSliceRows"
MAX_BLOCK_BYTES = "spark.hazardloom.maxBlockBytes"
MAX_BROADCAST_BYTES = "spark.hazardloom.maxBroadcastBytes"
MAX_FILTER_BYTES = "spark.hazardloom.maxFilterBytes"
MAX_FAN_IN = "spark.hazardloom.maxFanIn"
MAX_MERGE_BYTES = "spark.hazardloom.maxMergeBytes"
MAX_COX_FEATURES = "spark.hazardloom.maxCoxFeatures"
MAX_PANEL_COLUMNS = "spark.hazardloom.maxPanelColumns"
MAX_COMPACT_FILE_BYTES = "spark.hazardloom.maxCompactFileBytes"
MAX_VECTOR_LENGTH = "spark.hazardloom.maxVectorLength"
# Above this count, slices grow in size instead. This bounds all per-slice state: samples, boundaries and offsets.
MAX_SLICES = "spark.hazardloom.maxSlices"

_DEFAULTS = {
    MIN_SLICE_ROWS: 32_768,
    MAX_SLICE_ROWS: 1_048_576,
    MAX_BLOCK_BYTES: 32 << 20,
    MAX_BROADCAST_BYTES: 32 << 20,
    MAX_FILTER_BYTES: 32 << 20,
    MAX_FAN_IN: 128,
    MAX_MERGE_BYTES: 64 << 20,
    MAX_COX_FEATURES: 2048,
    MAX_PANEL_COLUMNS: 1024,
    MAX_COMPACT_FILE_BYTES: 64 << 20,
    MAX_VECTOR_LENGTH: 1 << 20,
    MAX_SLICES: 32_768,
}

# Row limits assume this many numeric values per row; wider rows get proportionally smaller slices.
_NOMINAL_WIDTH = 8
# Sorting and counting in NumPy needs working memory for about this many values per row, even for narrow rows.
COUNTING_WIDTH = 16


class GroupBound(NamedTuple):
    """Caller-supplied bounds on group size and count, so that an operator does not have to compute them."""

    largest: int
    n_groups: int = 1

    @property
    def n_rows(self) -> int:
        return self.largest * self.n_groups


def limit(spark: SparkSession | None, setting: str) -> int:
    """Return the configured limit, or the default if there is no session, such as inside a task."""
    return (
        int(spark.conf.get(setting, str(_DEFAULTS[setting])))
        if spark
        else _DEFAULTS[setting]
    )


def _scaled_limit(spark: SparkSession, setting: str, width: int) -> int:
    return limit(spark, setting) * _NOMINAL_WIDTH // max(width, _NOMINAL_WIDTH)


def max_rows_in_memory(spark: SparkSession, width: int = _NOMINAL_WIDTH) -> int:
    """Return the maximum number of rows that one task should hold in memory at a time."""
    return max(_scaled_limit(spark, MAX_SLICE_ROWS, width), 1)


def max_slice_rows(
    spark: SparkSession, n_rows: int, width: int = _NOMINAL_WIDTH
) -> int:
    """Return the maximum number of rows that one task should process for a table of ``n_rows``."""
    return max(max_rows_in_memory(spark, width), n_rows // limit(spark, MAX_SLICES))


def slice_rows(spark: SparkSession, n_rows: int, width: int = _NOMINAL_WIDTH) -> int:
    """Return the target rows per task for a table of ``n_rows``, using every core where the slice limits allow."""
    rows_per_core = n_rows // spark.sparkContext.defaultParallelism
    return min(
        max(rows_per_core, _scaled_limit(spark, MIN_SLICE_ROWS, width), 1),
        max_slice_rows(spark, n_rows, width),
    )


def max_array_rows_in_memory(spark: SparkSession, width: int = _NOMINAL_WIDTH) -> int:
    """Return the maximum number of rows one task should hold as arrays, which cannot spill to disk like Spark rows."""
    max_block_rows = limit(spark, MAX_BLOCK_BYTES) // (8 * max(width, COUNTING_WIDTH))
    return max(min(max_rows_in_memory(spark, width), max_block_rows), 1)


def max_array_slice_rows(
    spark: SparkSession, n_rows: int, width: int = _NOMINAL_WIDTH
) -> int:
    """Return the equivalent of ``max_slice_rows`` for rows processed as arrays."""
    return max(
        max_array_rows_in_memory(spark, width), n_rows // limit(spark, MAX_SLICES)
    )


def array_slice_rows(
    spark: SparkSession, n_rows: int, width: int = _NOMINAL_WIDTH
) -> int:
    """Return the equivalent of ``slice_rows`` for rows processed as arrays."""
    return min(
        slice_rows(spark, n_rows, width), max_array_slice_rows(spark, n_rows, width)
    )


def fits_one_task(
    spark: SparkSession, group_rows: int, n_groups: int = 1, width: int = _NOMINAL_WIDTH
) -> bool:
    """Return whether groups of at most ``group_rows`` rows can each be processed by a single task."""
    return group_rows <= slice_rows(spark, group_rows * n_groups, width)


def capacity(spark: SparkSession) -> int:
    """Return the maximum number of rows that can be partitioned without any slice exceeding the row limit."""
    return limit(spark, MAX_SLICES) * limit(spark, MAX_SLICE_ROWS)


def task_count(spark: SparkSession, n_rows: int, width: int = _NOMINAL_WIDTH) -> int:
    """Return the partition count for a compute-bound stage, which AQE would otherwise coalesce by byte size alone."""
    return max(
        spark.sparkContext.defaultParallelism,
        n_rows // slice_rows(spark, n_rows, width),
    )
