"""Intermediate tables for corpus-scale jobs, which must free disk space as they run.

Tables are written to the shared checkpoint directory, so they survive executor loss. Operators join materialized
tables rather than unmaterialized aggregates, because only then can adaptive query execution split a skewed partition.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from hazardloom.plans import sizing
from hazardloom.plans.scratch import MaterializedTable, materialize, scratch_scope

_WRITE_CONF_OVERRIDES = {
    # Upstream shuffle files are never read again once a table is materialized, so don't wait for GC to delete them.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies of each are in memory while it is sent to a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()
_original_conf: dict[SparkSession, dict[str, str]] = {}


@contextmanager
def _override_write_conf(spark: SparkSession) -> Iterator[None]:
    """Apply ``_WRITE_CONF_OVERRIDES``, restoring the original values when the session's last active writer exits."""

    def set_conf(conf: dict[str, str]) -> None:
        for key, value in conf.items():
            spark.conf.set(key, value)

    with _lock:
        if not _active_writers[spark]:
            _original_conf[spark] = {
                key: spark.conf.get(key) for key in _WRITE_CONF_OVERRIDES
            }
            set_conf(_WRITE_CONF_OVERRIDES)
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                set_conf(_original_conf.pop(spark))


def store(frame: DataFrame, **measures: str) -> MaterializedTable:
    """Materialize ``frame`` by writing it and reading it back. ``measures`` are SQL aggregates over all its rows."""
    with _override_write_conf(frame.sparkSession):
        return materialize(frame, **measures)


def store_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> MaterializedTable:
    """Materialize the result of ``build_fn``, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, build_fn())


def is_small(table: MaterializedTable) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return table.n_bytes <= sizing.limit(
        table.frame.sparkSession, sizing.MAX_BROADCAST_BYTES
    )


def broadcast_if_small(table: MaterializedTable) -> DataFrame:
    """Return the table's DataFrame, with a broadcast hint if its measured size is within the broadcast threshold."""
    return broadcast(table.frame) if is_small(table) else table.frame


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_partition_share(
    spark: SparkSession, total: int, min_share: int, max_share: int
) -> int:
    """Return ``total`` per shuffle partition, clamped to the bounds. Affects load balancing only, never results."""
    return min(max(total // shuffle_partitions(spark), min_share), max_share)
