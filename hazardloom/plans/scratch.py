"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A result that several steps read is written once as Parquet. This truncates its lineage, survives executor loss,
and collects table statistics in the same job, so later steps can be planned using its actual size.
"""

from __future__ import annotations

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from hazardloom.errors import HazardloomError
from hazardloom.functions.sql import aliased_exprs, quoted
from hazardloom.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_INLINE_ROWS = 1024
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table with its row count, uncompressed size and any extra metrics observed during the write."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    measures: Mapping[str, Any]

    def narrowed(self, subset_df: DataFrame) -> MaterializedTable:
        """Wrap a filter or projection of this table, keeping the measured size as an upper bound."""
        return replace(self, frame=subset_df)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise HazardloomError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


@functools.cache
def _session_folder(spark: SparkSession, parent: str) -> str:
    cleanup = ExitStack()
    atexit.register(cleanup.close)
    return cleanup.enter_context(storage.temporary_folder(spark, parent))


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, deleted when the program or enclosing ``scratch_scope`` exits."""
    folder = _scope_folder.get() or _session_folder(spark, shared_folder(spark))
    return storage.join(folder, f"{prefix}-{uuid.uuid4().hex}")


def persistent_path(spark: SparkSession, name: str) -> str:
    """Return a path in the shared directory that is kept until the program exits, even within a ``scratch_scope``."""
    return storage.join(_session_folder(spark, shared_folder(spark)), name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables written inside this context. Intended for long-running programs.

    Results depend on those tables, so they must be written or collected before the context exits.
    """
    with storage.temporary_folder(spark, shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _field_size_sql(field: StructField) -> str:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, NumericType | BooleanType):
        return "8"
    if isinstance(data_type, BinaryType):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16 + 8 * coalesce(array_size({name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        return f"16 + coalesce(16 * array_size({name}) + octet_length(array_join({name}, '')), 0)"
    return f"16 + coalesce(octet_length(string({name})), 0)"


def materialize(
    frame: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    **measures: str,
) -> MaterializedTable:
    """Write ``frame`` to the shared directory and read it back. ``measures`` are SQL aggregates over all its rows.

    ``options`` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "table")
    row_size_sql = " + ".join(map(_field_size_sql, frame.schema))
    observation = Observation()
    observed_df = frame.observe(
        observation,
        *aliased_exprs(n_rows="count(1)", n_bytes=f"sum({row_size_sql})", **measures),
    )
    observed_df.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    metrics = observation.get
    stored_df = spark.read.schema(frame.schema).parquet(path)
    return MaterializedTable(
        stored_df,
        metrics["n_rows"],
        metrics["n_bytes"] or 0,
        {name: metrics[name] for name in measures},
    )


def materialize_or_inline(frame: DataFrame, max_rows: int) -> MaterializedTable:
    """Materialize a narrow table of at most ``max_rows`` rows, inlining it in the query plan if that bound is small."""
    if max_rows > _MAX_INLINE_ROWS:
        return materialize(frame)
    arrow_table = frame.toArrow()
    return MaterializedTable(
        frame.sparkSession.createDataFrame(arrow_table, frame.schema),
        len(arrow_table),
        arrow_table.nbytes,
        {},
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of settings or model coefficients. Arrow inlines them in the plan, so no Python task runs."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
