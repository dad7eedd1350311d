"""Python worker utilities: ship this package to executors and release unused memory between tasks."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from hazardloom.plans.scratch import persistent_path
from hazardloom.sources import storage

_PACKAGE_DIR = Path(__file__).parents[1]
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()
# Below this input size, a worker retains too little memory to justify releasing and reallocating it for the next task.
_RELEASE_BYTES = 8 << 20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def ship_package(spark: SparkSession) -> None:
    """Send the package's sources to the executors, once per application.

    Does nothing if the package runs from an archive, which ``--py-files`` has already distributed.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = persistent_path(spark, f"{_PACKAGE_DIR.name}-sources.zip")
        storage.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(storage.to_uri(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def _release_memory() -> None:
    """Release unused memory from Arrow's pool and, where ``malloc_trim`` is available, from the Python/NumPy heap."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def with_memory_release(func: BatchFunction) -> BatchFunction:
    """Wrap a ``mapInArrow`` function so that the memory it frees is returned to the OS when it finishes.

    Spark reuses Python workers, whose allocators would otherwise retain memory from earlier tasks.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bytes = 0

        def track_bytes(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal n_bytes
            n_bytes += batch.get_total_buffer_size()
            return batch

        yield from func(map(track_bytes, batches))
        if n_bytes >= _RELEASE_BYTES:
            _release_memory()

    return wrapper
