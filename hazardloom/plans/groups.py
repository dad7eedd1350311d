"""Apply a NumPy function to each of many size-bounded groups.

``groupBy().applyInArrow()`` shuffles and sorts every row. Here each task first packs its rows into one row of
arrays per group, so that only the packed rows are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from hazardloom.plans.workers import with_memory_release, ship_package

# Packing holds about four copies of a chunk in memory, within a budget of 32 MiB per task.
_CHUNK_BYTES = (32 << 20) // 4


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, n_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _pack_groups(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _coalesce_batches(batches):
        indexed_keys = chunk.select(keys).append_column(
            "_row", pa.array(np.arange(len(chunk)))
        )
        groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "list")]
        )
        row_indices = groups["_row_list"].combine_chunks()
        values = chunk.drop_columns(keys).take(row_indices.values)
        packed = groups.select(keys)
        for name in values.column_names:
            list_column = pa.ListArray.from_arrays(
                row_indices.offsets, values[name].combine_chunks()
            )
            packed = packed.append_column(name, list_column)
        yield from packed.to_batches()


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, pa.Table], Iterable[tuple]],
    result_schema: str,
    n_tasks: int,
) -> DataFrame:
    """Apply ``func(key, non-key columns)`` to each group, returning ``keys`` followed by the ``result_schema`` columns.

    Each group must fit in one task, so the caller must split large groups or check their sizes first.
    """
    key_fields = [StructField(name, df.schema[name].dataType) for name in keys]
    value_fields = [
        StructField(field.name, ArrayType(field.dataType))
        for field in df.schema
        if field.name not in keys
    ]
    schema = StructType([*key_fields, *StructType.fromDDL(result_schema)])
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(key: tuple, packed: pa.Table) -> pa.Table:
        key_values = tuple(scalar.as_py() for scalar in key)
        rows = pa.table(
            {
                field.name: packed[field.name].combine_chunks().flatten()
                for field in value_fields
            }
        )
        records = [
            dict(zip(arrow_schema.names, (*key_values, *result), strict=True))
            for result in func(key_values, rows)
        ]
        return pa.Table.from_pylist(records, arrow_schema)

    ship_package(df.sparkSession)
    packed_df = df.mapInArrow(
        with_memory_release(partial(_pack_groups, list(keys))),
        StructType([*key_fields, *value_fields]),
    )
    return (
        packed_df.repartition(n_tasks, *keys)
        .groupBy(*keys)
        .applyInArrow(apply_to_group, schema)
    )
