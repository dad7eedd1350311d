"""Helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import threading
import weakref
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_MAX_THREADS = 8
_lock = threading.Lock()
_cached_frames: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions concurrently in the caller's job group and scheduler pool, and return their results in order."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def acquire_cached(df: DataFrame) -> DataFrame:
    """Persist ``df`` until ``release_cached``. Spark shares one cache entry between equal plans, even across jobs."""
    with _lock:
        _cached_frames.add(df)
    return df.persist()


def release_cached(df: DataFrame) -> None:
    """Unpersist ``df``, unless another job shares its cache entry and would have to recompute it on every pass."""
    with _lock:
        _cached_frames.discard(df)
        if not any(map(df.sameSemantics, _cached_frames)):
            df.unpersist()
