"""Exact deduplication using Grace hash partitioning.

Records are partitioned into buckets by a fingerprint of their text. Each bucket that fits in memory is deduplicated
with an open-addressing hash table that compares full texts, so fingerprint collisions never cause false matches.
Records in oversized buckets are spilled to a table in shared storage and recursively repartitioned with a different
hash until every bucket fits.

Rehashing cannot split a very large group of duplicates. To handle this skew, records are partially deduplicated
before spilling, starting within their input partitions before any shuffle. Only one representative of each local
group is passed to the next level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from hazardloom.errors import require_columns
from hazardloom.functions.sql import literal_col
from hazardloom.llm.batches import slice_by_bytes
from hazardloom.llm.columns import text_or_empty
from hazardloom.llm.staging import bounded_partition_share, broadcast_if_small, store
from hazardloom.plans.workers import ship_package

BUCKET_BYTES = 32 << 20
_MIN_BUCKET_BYTES = 256 << 10
_RECORD_OVERHEAD_BYTES = 64
# Target a quarter of the bucket capacity so that random variation rarely causes an overflow.
_HEADROOM_FACTOR = 4
# A record counts for at most 1/_MIN_RECORDS of a bucket, whatever its size, so every recursion level makes progress.
_MIN_RECORDS = 16


def find_duplicate_indices(texts: pa.Array, fingerprints: np.ndarray) -> np.ndarray:
    """Return the index of each text's representative: the equal text stored in a linear-probing hash table.

    Probing is vectorised. When several texts reach an empty slot, one is inserted and the rest are compared with it.
    """
    mask = (1 << (2 * len(texts)).bit_length()) - 1
    table = np.full(mask + 1, -1)
    representatives = np.empty(len(texts), np.int64)
    pending = np.arange(len(texts))
    slots = fingerprints & mask
    while len(pending):
        is_empty = table[slots] < 0
        table[slots[is_empty]] = pending[is_empty]
        stored = table[slots]
        is_match = stored == pending
        same_hash = np.flatnonzero(
            ~is_match & (fingerprints[stored] == fingerprints[pending])
        )
        is_match[same_hash] = pc.equal(
            texts.take(pending[same_hash]), texts.take(stored[same_hash])
        ).to_numpy(zero_copy_only=False)
        representatives[pending[is_match]] = stored[is_match]
        pending = pending[~is_match]
        slots = (slots[~is_match] + 1) & mask
    return representatives


def _deduplicate_batch(records: pa.Table, with_text: bool = True) -> pa.Table:
    """Mark duplicates within ``records``. Text is retained only for kept records, and only if ``with_text`` is set."""
    texts = records["text"].combine_chunks()
    group_ids = find_duplicate_indices(texts, records["fingerprint"].to_numpy())
    id_order = (
        pc.array_sort_indices(records["doc_id"], null_placement="at_start")
        .to_numpy()
        .astype(np.int64)
    )
    max_rank = np.zeros(len(records), np.int64)
    np.maximum.at(max_rank, group_ids[id_order], np.arange(len(records)))
    keep_indices = id_order[max_rank[group_ids]]
    is_kept = keep_indices == np.arange(len(records))
    updated_columns = {
        "text": pc.if_else(is_kept & with_text, texts, pa.scalar("", texts.type)),
        "keep_id": records["doc_id"].take(keep_indices),
        "keep_record": records["record"].take(keep_indices),
        "group_size": np.bincount(group_ids, records["group_size"].to_numpy()).astype(
            np.int64
        )[group_ids],
        "kept": is_kept,
    }
    return pa.table(
        {
            name: updated_columns.get(name, records[name])
            for name in records.column_names
        }
    )


def _resolve_duplicates(
    records: DataFrame, bucket_bytes: int, only_kept: bool, level: int = 0
) -> DataFrame:
    """Deduplicate recursively. Return kept records with their text if ``only_kept``, else all records without text."""
    spark = records.sparkSession
    schema = records.schema.toNullable()
    record_bytes = octet_length("text").cast("long") + _RECORD_OVERHEAD_BYTES
    sizes = store(
        records.select("fingerprint", record_bytes.alias("size")),
        total="coalesce(sum(size), 0)",
    )
    capacity = bounded_partition_share(
        spark, sizes.measures["total"], _MIN_BUCKET_BYTES, bucket_bytes
    )
    n_buckets = _HEADROOM_FACTOR * sizes.measures["total"] // capacity + 1
    bucket = pmod(xxhash64("fingerprint", lit(level)), lit(n_buckets)).alias("bucket")
    bucket_size = F.sum(least("size", lit(capacity // _MIN_RECORDS + 1)))
    oversized = store(
        sizes.frame.groupBy(bucket)
        .agg(ceil(bucket_size / capacity).alias("parts"))
        .where("parts > 1")
    )

    def dedup_bucket(bucket_records: pa.Table) -> pa.Table:
        marked = _deduplicate_batch(bucket_records, with_text=only_kept)
        return marked.filter(marked["kept"]) if only_kept else marked

    def dedup_map_side(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], bucket_bytes):
                yield from _deduplicate_batch(
                    pa.Table.from_batches([batch[rows]])
                ).to_batches()

    bucketed = records.withColumn("bucket", bucket)
    if not oversized.n_rows:
        return bucketed.groupBy("bucket").applyInArrow(dedup_bucket, schema)
    resolved = (
        bucketed.join(broadcast_if_small(oversized), "bucket", "left_anti")
        .groupBy("bucket")
        .applyInArrow(dedup_bucket, schema)
    )

    overflow = bucketed.join(broadcast_if_small(oversized), "bucket")
    if level == 0:
        with_record_ids = overflow.withColumn("record", monotonically_increasing_id())
        pre_deduped = with_record_ids.select(schema.names).mapInArrow(
            dedup_map_side, schema
        )
    else:
        salted = overflow.withColumn(
            "bucket", xxhash64("bucket", pmod(xxhash64("record"), "parts"))
        )
        pre_deduped = (
            salted.select(schema.names)
            .groupBy("bucket")
            .applyInArrow(lambda group: _deduplicate_batch(group), schema)
        )
    spilled = store(pre_deduped.where("kept") if only_kept else pre_deduped).frame
    representatives = _resolve_duplicates(
        spilled.where("kept"), bucket_bytes, only_kept, level + 1
    )
    if only_kept:
        return resolved.unionByName(representatives)

    result_cols = ["keep_id", "keep_record", "group_size"]
    results = store(representatives.select(col("record").alias("leader"), *result_cols))
    members = (
        spilled.withColumn("leader", col("keep_record"))
        .drop(*result_cols)
        .join(broadcast_if_small(results), "leader")
    )
    is_kept = col("record") == col("keep_record")
    return resolved.unionByName(
        members.withColumns({"kept": is_kept, "text": lit("")}).drop("leader")
    )


def _to_dedup_records(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Initialise each row as a singleton group. ``record`` identifies spilled rows, since ``doc_id`` may not be unique."""
    require_columns(docs, "doc_id", "text", *carry)
    ship_package(docs.sparkSession)
    return docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        col("text").isNull().alias("lacks_text"),
        xxhash64(text_or_empty()).alias("fingerprint"),
        *(
            lit(0).cast("long").alias(name)
            for name in ("bucket", "record", "keep_record")
        ),
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        *(literal_col(name).alias(f"carried_{i}") for i, name in enumerate(carry)),
    )


def mark_copies(
    docs: DataFrame, carry: Sequence[str] = (), *, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Mark exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``carry`` columns per row.

    Rows are grouped by identical text, with null treated as an empty string. Each group keeps the row with the largest
    id, with null ids ranked lowest. On a tie, such as fully duplicated rows, exactly one row is kept. Other columns
    are ignored. Each task holds about ``bucket_bytes`` of text at a time, or 16 texts if their total size is larger.
    Texts are compared in full regardless of length. Empty input returns an empty DataFrame.
    """
    marked = _resolve_duplicates(
        _to_dedup_records(docs, carry), bucket_bytes, only_kept=False
    )
    passthrough_cols = [col(f"carried_{i}").alias(name) for i, name in enumerate(carry)]
    return marked.select("doc_id", "keep_id", "group_size", "kept", *passthrough_cols)


def drop_copies(docs: DataFrame, *, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Drop exact duplicates, returning the rows ``mark_copies`` keeps with all columns unchanged. Each is shuffled once."""
    passthrough_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    deduped = _resolve_duplicates(
        _to_dedup_records(docs, passthrough_cols), bucket_bytes, only_kept=True
    )
    output_cols = {name: col(f"carried_{i}") for i, name in enumerate(passthrough_cols)}
    output_cols |= {
        "doc_id": col("doc_id"),
        "text": when(~col("lacks_text"), col("text")),
    }
    return deduped.select(*(output_cols[name].alias(name) for name in docs.columns))
