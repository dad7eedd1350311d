"""Serialization of Python values, such as blocks and partial results, as numbered DataFrame rows."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

PACKED_SCHEMA = "number bigint, payload binary"


def as_binary(data: bytes | memoryview) -> pa.Array:
    """Wrap ``data`` in a single-element binary array. Unlike ``pa.array``, this is zero-copy."""
    buffer = pa.py_buffer(data)
    return pa.Array.from_buffers(
        pa.binary(), 1, [*pa.array([0, buffer.size], pa.int32()).buffers(), buffer]
    )


def binary_views(column: pa.Array) -> Iterator[pa.Buffer]:
    """Return a view of each value in a binary column that has no nulls. Unlike its scalars, views are zero-copy."""
    _, offsets_buffer, data_buffer = column.buffers()
    offset_type = pa.int64() if pa.types.is_large_binary(column.type) else pa.int32()
    offsets = pa.Array.from_buffers(
        offset_type, len(column) + 1, [None, offsets_buffer], offset=column.offset
    )
    return (data_buffer[start:end] for start, end in pairwise(offsets.to_pylist()))


def pack(number: int, value: Any) -> pa.RecordBatch:
    payload = as_binary(pickle.dumps(value, protocol=5))
    return pa.record_batch(
        {"number": pa.array([number], pa.int64()), "payload": payload}
    )


def pack_all(items: Iterable[tuple[int, Any]]) -> pa.Table:
    return pa.Table.from_batches(
        [pack(*item) for item in items], pack(0, None).schema
    ).combine_chunks()


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Any]]:
    for batch in filter(len, batches):
        for number, payload in zip(
            batch["number"].to_pylist(), binary_views(batch["payload"]), strict=True
        ):
            yield number, pickle.loads(payload)


def unpack_by_number(rows: pa.Table | DataFrame) -> dict[int, Any]:
    """Deserialize a small table into a dict of values, keyed and sorted by number."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return dict(sorted(unpack(table.to_batches()), key=itemgetter(0)))
